"""Language identification by hyperdimensional profiles.

After Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016). Every letter has
a random vector of signs. A trigram binds its letters by multiplying their vectors, each rotated by
its place. A document bundles its trigrams by addition, and a language its documents. Vectors follow
from a hash of the letter, so any script works without a table, and all sums are exact integers.
"""

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from repocatalog.functions.sql import columns
from repocatalog.llm.batches import (
    code_points,
    lengths_to_segment_ids,
    find_runs,
    splitmix64,
    slice_text_batches,
)
from repocatalog.operators.balance import spread
from repocatalog.runtime.scratch import checkpoint
from repocatalog.runtime.session import broadcast_value, register_module_by_value

register_module_by_value(__name__)

DIMENSIONS = 2048
UNDETERMINED = "und"
# Unrelated vectors have a cosine of 0 ± 0.022; this is 4.5 standard deviations above that.
MIN_SCORE = 0.1
# More than ISO 639-3 lists. The prototypes of so many take 80 MB.
MAX_LANGUAGES = 10_000

_SPACE = ord(" ")
_MAX_BATCH_TEXTS = 256
_MAX_BATCH_TRIGRAMS = 512

# Gives the vectors of some numbered trigrams, with a one for each minus sign.
_Binder = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class LanguageProfiles:
    """The languages in alphabetical order, and a prototype of unit length for each."""

    languages: list[str]
    prototypes: np.ndarray

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """The nearest language `lang_pred` of each text, and the cosine to it as `score`."""
        trigrams = _Trigrams(texts)
        profiles = _l2_normalize(
            trigrams.bundle(np.arange(len(texts)), self.prototypes.shape[1])
        )
        no_language = np.where(trigrams.has_letter, -np.inf, np.inf)
        cosines = np.column_stack([profiles @ self.prototypes.T, no_language])
        nearest = cosines.argmax(axis=1)
        scores = np.where(
            nearest < len(self.languages), cosines.max(axis=1).clip(0, 1), 0
        )
        names = pa.array([*self.languages, UNDETERMINED]).take(nearest)
        return pa.StructArray.from_arrays(
            [names, scores.round(9)], ["lang_pred", "score"]
        )


def train_profiles(
    labelled: DataFrame, dimensions: int = DIMENSIONS
) -> LanguageProfiles:
    """Prototypes from the `text` and `lang` of all rows. Rows without either teach nothing."""

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in slice_text_batches(batches):
            languages = batch["lang"].dictionary_encode()
            sums = _Trigrams(batch["text"]).bundle(
                languages.indices.to_numpy(), dimensions
            )
            for language, vector in zip(languages.dictionary.to_pylist(), sums):
                totals[language] = totals.get(language, 0) + vector.astype(np.int64)
        for language, vector in totals.items():
            yield pa.record_batch({"lang": [language], "vector": [vector]})

    examples = spread(labelled.select("text", "lang").dropna())
    cells = (
        examples.mapInArrow(partial_sums, "lang string, vector array<bigint>")
        .selectExpr("lang", "posexplode(vector) AS (place, value)")
        .groupBy("lang", "place")
        .agg(*columns(value="sum(value)"))
    )
    ordered = "sort_array(collect_list(struct(place, value))).value"
    vectors = checkpoint(cells.groupBy("lang").agg(*columns(vector=ordered)))
    if vectors.n_rows > MAX_LANGUAGES:
        raise ValueError(
            f"{vectors.n_rows} distinct values of lang cannot all be languages."
        )
    table = vectors.rows.toArrow().sort_by("lang")
    sums = table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dimensions)
    return LanguageProfiles(
        table["lang"].to_pylist(), _l2_normalize(sums).astype(np.float32)
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """The rows of `docs` with `lang_pred` and a `score` from 0 to 1, judged by the whole `text`.

    A text that is null or has no letter is `und` with score 0, as are all if no language was
    learned. Ties go to the first language in alphabetical order. Rows are treated one by one, so
    repeated rows stay repeated and no rows give no rows. Other columns are kept, unless the result
    takes their name.
    """
    shared = broadcast_value(docs.sparkSession, profiles)

    @arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        slices = slice_text_batches(
            [pa.record_batch({"text": texts})], max_rows=_MAX_BATCH_TEXTS
        )
        return pa.concat_arrays(
            [shared.value.identify(part["text"]) for part in slices]
        )

    # Marked non-deterministic, the function is not run a second time for a later condition.
    judged = spread(docs).withColumn("score", identify.asNondeterministic()("text"))
    return judged.withColumns(
        {name: col("score")[name] for name in ("lang_pred", "score")}
    )


def filter_by_language_score(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """The rows of `docs`, unchanged, that are in a learned language with at least that score."""
    judged = identify_languages(docs.selectExpr("text", "struct(*) AS doc"), profiles)
    return judged.filter(
        f"lang_pred != '{UNDETERMINED}' AND score >= {min_score}"
    ).select("doc.*")


class _Trigrams:
    """The letter trigrams of some texts. Whatever stands between words counts as one space."""

    def __init__(self, texts: pa.Array):
        padded = [f" {text or ''} " for text in texts.to_pylist()]
        lengths = np.array([len(text) for text in padded])
        codes = code_points("".join(padded))
        self._alphabet, number_of_code, is_letter = _alphabet(codes)
        self.has_letter = np.logical_or.reduceat(
            is_letter[codes], np.cumsum(lengths) - lengths
        )

        letters = number_of_code[codes]
        text_no = lengths_to_segment_ids(lengths)
        counts = np.ones(len(codes), bool)
        counts[1:] = (
            (letters[1:] > 0) | (letters[:-1] > 0) | (text_no[1:] != text_no[:-1])
        )
        letters = letters[counts]
        text_no = text_no[counts]
        base = len(self._alphabet)
        keys = (
            (text_no[2:] * base + letters[:-2]) * base + letters[1:-1]
        ) * base + letters[2:]
        keys, n_times = np.unique(keys[text_no[2:] == text_no[:-2]], return_counts=True)
        self._text_no, trigrams = np.divmod(keys, base**3)
        self._distinct, self._trigram_no = np.unique(trigrams, return_inverse=True)
        # One more for each doubling, so that a word said a hundred times does not drown the rest.
        self._weights = np.frexp(n_times)[1]

    def bundle(self, group_of_text: np.ndarray, dimensions: int) -> np.ndarray:
        """For each group of texts, the weighted sum of the vectors of their trigrams."""
        group = group_of_text[self._text_no]
        sums = np.zeros((int(group_of_text.max()) + 1, dimensions))
        bind = _make_binder(self._alphabet, self._distinct, dimensions)
        # Multiplying a matrix pays only for a trigram that many of the groups have.
        is_common = np.bincount(self._trigram_no, self._weights) > 4 + len(sums) // 16
        uses = np.array([group, self._trigram_no, self._weights])
        _accumulate_by_matmul(sums, *uses[:, is_common[self._trigram_no]], bind)
        _accumulate_by_group(sums, *uses[:, ~is_common[self._trigram_no]], bind)
        return sums


def _make_binder(
    alphabet: np.ndarray, trigrams: np.ndarray, dimensions: int
) -> _Binder:
    """With a set bit for each minus sign, multiplying vectors is their exclusive or."""
    is_minus = _letter_vectors(alphabet, dimensions) < 0
    rotated = [
        np.packbits(np.roll(is_minus, turns, axis=1), axis=1) for turns in (2, 1, 0)
    ]
    letters = np.unravel_index(trigrams, [len(alphabet)] * 3)

    def bind(numbers: np.ndarray) -> np.ndarray:
        first, second, third = (
            bits[letter[numbers]] for bits, letter in zip(rotated, letters)
        )
        return np.unpackbits(first ^ second ^ third, axis=1)

    return bind


def _accumulate_by_matmul(
    sums: np.ndarray,
    group: np.ndarray,
    trigram: np.ndarray,
    weight: np.ndarray,
    bind: _Binder,
) -> None:
    is_used = np.bincount(trigram) > 0
    used = np.flatnonzero(is_used)
    column = (np.cumsum(is_used) - 1)[trigram]
    cells = np.bincount(group * len(used) + column, weight, len(sums) * len(used))
    weights = cells.reshape(len(sums), len(used))
    sums += weights.sum(axis=1, keepdims=True)
    for start in range(0, len(used), _MAX_BATCH_TRIGRAMS):
        block = slice(start, start + _MAX_BATCH_TRIGRAMS)
        is_minus = bind(used[block])[:, : sums.shape[1]]
        sums -= 2 * (weights[:, block].astype(np.float32) @ is_minus.astype(np.float32))


def _accumulate_by_group(
    sums: np.ndarray,
    group: np.ndarray,
    trigram: np.ndarray,
    weight: np.ndarray,
    bind: _Binder,
) -> None:
    order = np.argsort(group, kind="stable")
    group, trigram = (
        np.repeat(values[order], weight[order]) for values in (group, trigram)
    )
    for first, size in zip(*find_runs(group)):
        # Up to 255 minus signs can be counted in one byte.
        for start in range(first, first + size, 255):
            is_minus = bind(trigram[start : min(start + 255, first + size)])
            n_minus = is_minus.sum(axis=0, dtype=np.uint8)[: sums.shape[1]]
            sums[group[first]] += len(is_minus) - 2.0 * n_minus


def _alphabet(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The space and the lower-case letters and marks in use, and two tables by code point.

    These give a character's place in that alphabet, and whether it is a letter.
    """
    used = np.flatnonzero(np.bincount(codes))
    classes = [unicodedata.category(chr(code))[0] for code in used]
    lowered = [ord(chr(code).lower()[0]) for code in used]
    folded = np.where(np.isin(classes, ["L", "M"]), lowered, _SPACE)
    alphabet, places = np.unique(folded, return_inverse=True)
    number_of_code = np.zeros(used[-1] + 1, np.int32)
    is_letter = np.zeros(used[-1] + 1, bool)
    number_of_code[used], is_letter[used] = places, np.equal(classes, "L")
    return alphabet, number_of_code, is_letter


def _letter_vectors(letters: np.ndarray, dimensions: int) -> np.ndarray:
    seeds = (letters[:, np.newaxis] << 32) + np.arange(-(-dimensions // 64))
    bits = np.unpackbits(splitmix64(seeds).view(np.uint8), axis=1, count=dimensions)
    return 1 - 2 * bits.view(np.int8)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Whole-numbered vectors scaled to length one; zero stays zero."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
