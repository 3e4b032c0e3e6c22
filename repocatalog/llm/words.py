"""Split text into words on ASCII whitespace, in Spark SQL and in Python tasks.

Null text is treated as empty.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from repocatalog.functions.sql import Sql, quote
from repocatalog.runtime.session import register_module_by_value

register_module_by_value(__name__)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]++|(?<! ))"


def extract_words(text: Sql, pattern: str = WORD_PATTERN) -> Sql:
    """Extract the words in `text` as an array."""
    return f"regexp_extract_all(coalesce({text}, ''), {quote(pattern)}, 0)"


def normalize_whitespace(text: Sql) -> Sql:
    """Collapse each run of ASCII whitespace into a single space and trim the result."""
    return f"trim(regexp_replace(coalesce({text}, ''), {quote(_IRREGULAR_WHITESPACE_PATTERN)}, ' '))"


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Encode texts as UTF-8 bytes so that `split()` and `lower()` use ASCII-only rules."""
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words: `ids` index into `vocabulary`; text i starts at `offsets[i]`."""

    ids: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts and dictionary-encode the words so each distinct word is processed only once."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    # Leading or trailing whitespace produces an empty token.
    is_empty = pc.equal(tokens.values, "")
    raw_offsets = tokens.offsets.to_numpy()
    encoded = tokens.values.filter(pc.invert(is_empty)).dictionary_encode()
    offsets = raw_offsets - np.searchsorted(
        pc.indices_nonzero(is_empty).to_numpy(), raw_offsets
    )
    return EncodedWords(encoded.indices.to_numpy(), encoded.dictionary, offsets)
