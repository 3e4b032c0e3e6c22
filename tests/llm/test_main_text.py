"""Tests and helpers for main-text extraction, using synthetic pages with known article text."""

import random
import re
from html import escape, unescape

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from repocatalog.llm import queries
from repocatalog.llm.suffix_array import max_repeat_frequency, build_suffix_array
from tests.llm.corpus import generate_text

# In the layouts without semantic markup, only repetition distinguishes boilerplate from the article.
FLAT_LAYOUT = (
    "<body><p>{menu}<p>Home<p>{title}{paragraphs}<p>{notice}<p>{footer}</body>"
)
NESTED_LAYOUT = """<div class=a>{menu}</div><div class=b><div class=c>{advert}</div><h1>{title}</h1>
    <div class=d>{paragraphs}<div class=e>{advert}</div><p>{notice}</p></div></div>
    <div class=f><b>Have your say</b>{comments}</div><div class=g>{footer} {number}</div>"""
TABLE_LAYOUT = """<table><tr><td class=a>{menu}<td class=b><h2>{title}</h2>{paragraphs}
    <td class=c>{advert}<tr><td class=d>{footer}</table>"""
SEMANTIC_LAYOUT = """<div>{menu}</div><div class=z>{stray}</div>
    <article><header><h1>{title}</h1></header>{paragraphs}<p>{notice}</article>{comments}"""


def make_site_pages(layout, host, n_pages, first_id=0, n_adverts=5):
    """Return synthetic page rows for a host and the expected article text keyed by page ID."""
    rng, rows, articles = random.Random(host), [], {}
    boilerplate = {
        section: generate_text(host + section, 12)
        for section in ("menu", "notice", "footer")
    }
    for page_id in range(first_id, first_id + n_pages):
        lengths = [5, 60, 2, 45][: rng.randint(2, 4)]
        title, *body = (
            generate_text(f"{host}{page_id}-{length}", length) for length in lengths
        )
        body += [generate_text("quotation", 20)] if page_id % 10 == 9 else []
        comments = (
            generate_text(f"{page_id}+{k}", 25) for k in range(rng.randint(0, 6))
        )
        html = layout.format(
            title=title,
            paragraphs="".join(f"<p>{escape(line)}</p>" for line in body),
            advert=generate_text(f"advert {rng.randrange(n_adverts)}", 15),
            comments="".join(f"<div class=k>{comment}</div>" for comment in comments),
            stray=generate_text(f"stray {page_id}", 10),
            number=page_id,
            **boilerplate,
        )
        rows.append((page_id, f"https://{host}/{page_id}", html))
        articles[page_id] = "\n".join([title, *body])
    return rows, articles


def extract_article_text(html):
    blocks = re.split(r"<[^>]*>", re.search(r"(?s)<article>(.*)</article>", html)[1])
    return "\n".join(
        filter(None, (" ".join(unescape(block).split()) for block in blocks))
    )


@given(
    st.lists(st.tuples(st.integers(-1, 1), st.integers(0, 3)), max_size=60),
    st.integers(1, 5),
)
def test_suffix_array_and_repeat_frequencies_match_brute_force(stream, length):
    tokens, page_ids = ([entry[field] for entry in stream] for field in (0, 1))
    positions = range(len(tokens))
    starts = range(len(tokens) - length + 1)
    assert list(build_suffix_array(np.array(tokens, int))) == sorted(
        positions, key=lambda pos: tokens[pos:]
    )
    page_counts = [
        len(
            {
                page_ids[j]
                for j in starts
                if tokens[i : i + length] == tokens[j : j + length]
            }
        )
        for i in starts
    ]
    expected = [
        max(page_counts[max(pos - length + 1, 0) : pos + 1], default=1)
        for pos in positions
    ]
    assert (
        list(
            max_repeat_frequency(np.array(tokens, int), np.array(page_ids, int), length)
        )
        == expected
    )
