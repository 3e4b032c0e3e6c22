"""Batch text encoding with a `tokenizers` tokenizer and a per-word cache."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from repocatalog.llm.batches import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    expand_ranges,
    splitmix64,
)
from repocatalog.llm.words import split_words
from repocatalog.runtime.session import register_module_by_value

register_module_by_value(__name__)

_ID_LIST_TYPE = pa.list_(pa.uint32())
# Each cache slot stores a word and its token ids in 64 bytes, for a total of 64 MB.
_N_SLOTS = 1 << 20
_WORD_BYTES = 24
_IDS_PER_SLOT = 10
_NO_ID = np.iinfo(np.uint32).max

_LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(128), *range(0xC0, 0x100)]))
)
_PUNCTUATION = '.,:;!?)"*%&$#'
# Per-word encoding is enabled only if it matches the tokenizer's own output on this text.
_PROBE_TEXT = f" It's  a\tTEST,\n\nof 12 Spaces... e.g., İ. why?! {_LATIN_LETTERS}.\r\n"


class TokenEncoder:
    """Reproduces a tokenizer's ids, with two fast paths for tokenizers that discard whitespace.

    Token ids of recent words are cached. Uncached words of only Latin letters are passed directly to
    the tokenizer's model, using precomputed normalizer and pre-tokenizer output for each letter.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null text."""
        non_null_texts = texts.fill_null("").cast(pa.string())
        return (
            self._encode_by_word(non_null_texts)
            if self.goes_by_word
            else self.encode_whole(non_null_texts)
        )

    def encode_whole(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, bypassing the fast paths."""
        encodings = (
            self._tokenizer.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        return pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)

    @cached_property
    def goes_by_word(self) -> bool:
        """Whether the tokenizer supports the fast paths. Added tokens must not look like words."""
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe_matches = self._encode_by_word(
            pa.array([_PROBE_TEXT])
        ) == self.encode_whole(pa.array([_PROBE_TEXT]))
        return probe_matches and all(
            re.fullmatch(r"[<\[]\S+", token) for token in added_tokens
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _spellings(self) -> dict[int, str]:
        normalizer = self._tokenizer.normalizer or normalizers.Sequence([])
        pre_tokenizer = (
            self._tokenizer.pre_tokenizer or pre_tokenizers.WhitespaceSplit()
        )
        normalized = {
            ord(letter): normalizer.normalize_str(letter) for letter in _LATIN_LETTERS
        }
        translation_table = {
            code: pre_tokenizer.pre_tokenize_str(text)[0][0]
            for code, text in normalized.items()
        }
        return translation_table | {ord(" "): " "}

    @cached_property
    def _memory(self) -> np.ndarray:
        return np.full((_N_SLOTS, _WORD_BYTES // 4 + _IDS_PER_SLOT), _NO_ID, np.uint32)

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(texts)
        return _concat_lists(
            self._recall(words.vocabulary).take(words.ids), words.offsets
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Encode distinct words through the cache. A new entry evicts the one in its hash slot."""
        padded = pc.ascii_rpad(words, _WORD_BYTES).cast(pa.binary())
        padded = pc.binary_slice(padded, 0, _WORD_BYTES)
        keys = np.frombuffer(
            padded.buffers()[2], np.uint32, len(words) * _WORD_BYTES // 4
        )
        keys = keys.reshape(-1, _WORD_BYTES // 4)
        slots = (
            splitmix64(keys.view(np.uint64) @ splitmix64(np.arange(_WORD_BYTES // 8)))
            % _N_SLOTS
        )
        cached_keys, cached_ids = np.hsplit(
            self._memory.take(slots, axis=0), [-_IDS_PER_SLOT]
        )
        misses = np.flatnonzero((cached_keys != keys).any(axis=1))
        new_ids = self._encode_new(words.take(misses))

        n_ids = new_ids.value_lengths().to_numpy()
        is_cacheable = (n_ids <= _IDS_PER_SLOT) & (
            pc.binary_length(words).to_numpy()[misses] < _WORD_BYTES
        )
        n_ids = n_ids[is_cacheable]
        padded_ids = np.full((is_cacheable.sum(), _IDS_PER_SLOT), _NO_ID, np.uint32)
        padded_ids[
            lengths_to_segment_ids(n_ids), expand_ranges(np.zeros_like(n_ids), n_ids)
        ] = new_ids.filter(is_cacheable).flatten()
        self._memory[slots[misses[is_cacheable]]] = np.hstack(
            [keys[misses[is_cacheable]], padded_ids]
        )

        is_valid_id = cached_ids != _NO_ID
        indices = np.arange(len(words))
        cached_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(is_valid_id.sum(axis=1)), cached_ids[is_valid_id]
        )
        indices[misses] = len(words) + np.arange(len(misses))
        return pa.concat_arrays([cached_lists, new_ids]).take(indices)

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        """Encode uncached words, handling a Latin-only word's trailing punctuation separately."""
        stems = pc.ascii_rtrim(words, _PUNCTUATION)
        is_latin = pc.equal(pc.utf8_ltrim(stems, _LATIN_LETTERS), "")
        suffixes = pc.utf8_ltrim(words, _LATIN_LETTERS)
        remainders = pc.if_else(is_latin, suffixes, words).dictionary_encode()
        latin_text = " ".join(
            pc.if_else(is_latin, stems, "").to_numpy(zero_copy_only=False)
        )
        stem_tokens = map(
            self._tokenizer.model.tokenize,
            latin_text.translate(self._spellings).split(" "),
        )
        stem_ids = pa.array(
            [[token.id for token in tokens] for tokens in stem_tokens], _ID_LIST_TYPE
        )
        parts = pa.concat_arrays([stem_ids, self.encode_whole(remainders.dictionary)])
        order = np.column_stack(
            [np.arange(len(words)), len(stem_ids) + remainders.indices.to_numpy()]
        )
        return _concat_lists(parts.take(order.ravel()), 2 * np.arange(len(words) + 1))


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
