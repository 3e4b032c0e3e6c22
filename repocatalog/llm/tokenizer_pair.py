"""Text encoding with two tokenizers whose token streams must decode to the same bytes."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from repocatalog.llm.batches import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    slice_text_batches,
)
from repocatalog.llm.words import EncodedWords, encode_utf8
from repocatalog.runtime.session import register_module_by_value

register_module_by_value(__name__)

_ID_LIST_TYPE = pa.list_(pa.int32())
# Bytes of text per encoding batch. The distinct words in a batch are encoded together.
_BYTES_AT_A_TIME = 6 << 20
# Bytes of text per output slice. Alignment needs over 100 times this much memory.
_BYTES_PER_SLICE = 256 << 10
# Size limit for each worker's cache of words and their token ids.
_MEMORY_BYTES = 64 << 20
_BYTES_PER_PART = 1 << 20


class TokenizerPair:
    """A byte-level BPE tokenizer from `tokenizers` (A) and a SentencePiece model (B).

    Both encode text with a prefix space: it is prepended for A, and B adds its own. Special token
    strings are treated as ordinary text.
    """

    def __init__(self, byte_level_json: str, sentencepiece_model: bytes):
        self._byte_level_json = byte_level_json
        self._piece_model = sentencepiece_model

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, pa.ListArray, pa.ListArray]]:
        """Yield small batch slices, each with the A and B token ids of its `text` column.

        A text has no ids if it is null or empty, or if either tokenizer fails to round-trip it.
        """
        for batch in slice_text_batches(batches, _BYTES_AT_A_TIME):
            words = self._split(batch["text"])
            _, *word_token_ids, is_word_lossless = self._recall(
                words.vocabulary
            ).columns
            row_ids = lengths_to_segment_ids(words.counts)
            is_word_lossless = is_word_lossless.to_numpy(zero_copy_only=False)
            is_text_lossless = (
                np.bincount(row_ids[~is_word_lossless[words.ids]], minlength=len(batch))
                == 0
            )
            valid_word_ids, offsets = words.ids[
                is_text_lossless[row_ids]
            ], lengths_to_offsets(words.counts * is_text_lossless)
            for rows in slice_text_batches([batch], _BYTES_PER_SLICE):
                bounds, offsets = offsets[: len(rows) + 1], offsets[len(rows) :]
                ids_per_word = (
                    ids.take(valid_word_ids[bounds[0] : bounds[-1]])
                    for ids in word_token_ids
                )
                yield rows, *(
                    _concat_lists(ids, bounds - bounds[0]) for ids in ids_per_word
                )
            pa.default_memory_pool().release_unused()

    @cached_property
    def token_sizes(self) -> list[np.ndarray]:
        """Token lengths in bytes for A and B, indexed by token id."""
        return [
            pc.binary_length(token_bytes).to_numpy() for token_bytes in self._spellings
        ]

    @cached_property
    def _a(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._byte_level_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _b(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._piece_model)

    @cached_property
    def _spellings(self) -> tuple[pa.Array, pa.Array]:
        # Byte-level BPE maps printable bytes to themselves and the rest to code points from U+0100.
        remapped_bytes = (
            byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
        )
        byte_decoder = dict(enumerate(remapped_bytes, 0x100))
        tokens = (
            self._a.id_to_token(token_id) or ""
            for token_id in range(self._a.get_vocab_size())
        )
        a_bytes = [
            token.translate(byte_decoder).encode("latin-1", "replace")
            for token in tokens
        ]
        pieces = map(self._b.id_to_piece, range(len(self._b)))
        b_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if self._b.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        ]
        return pa.array(a_bytes, pa.binary()), pa.array(b_bytes, pa.binary())

    @cached_property
    def _has_tokens_across_words(self) -> bool:
        matches = pc.match_substring_regex(pa.concat_arrays(self._spellings), "[!-~] ")
        return pc.any(matches).as_py()

    def _split(self, texts: pa.Array) -> EncodedWords:
        """Split texts before each space that follows non-whitespace, provided no token spans words."""
        prefixed_texts = [b" " + text for text in encode_utf8(texts)]
        data = b"".join(prefixed_texts)
        bounds = lengths_to_offsets(list(map(len, prefixed_texts)))
        byte_values = np.frombuffer(data, np.uint8)
        spaces = np.flatnonzero(byte_values == 0x20)
        prev1, prev2, prev3 = (
            byte_values.take(spaces - n, mode="clip") for n in (1, 2, 3)
        )
        # In UTF-8, all non-ASCII whitespace starts with byte C2, E1, E2 or E3.
        may_follow_whitespace = (
            (prev1 <= 0x20) | (prev2 == 0xC2) | (prev3 - np.uint8(0xE1) < 3)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[~may_follow_whitespace]] = not self._has_tokens_across_words
        is_boundary[bounds[1:] - 1], is_boundary[bounds] = False, True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, *map(pa.py_buffer, (word_offsets, data))
        )
        encoded = words.dictionary_encode()
        return EncodedWords(
            encoded.indices.to_numpy(),
            encoded.dictionary,
            word_offsets.searchsorted(bounds),
        )

    @cached_property
    def _memory(self) -> list[pa.RecordBatch]:
        """The word cache, stored in chunks so that appending does not copy every entry."""
        return [self._encode_words(pa.array([" "], pa.large_string()))]

    def _recall(self, words: pa.Array) -> pa.RecordBatch:
        """Return the `_encode_words` result for distinct words, encoding only cache misses."""
        cache = pa.Table.from_batches(self._memory)
        word_indices = pc.index_in(cache["word"], words)
        hits = word_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        encoded = self._encode_words(words.take(misses))
        if cache.nbytes + encoded.nbytes <= _MEMORY_BYTES:
            partial_chunks = (
                [self._memory.pop()]
                if self._memory[-1].nbytes < _BYTES_PER_PART
                else []
            )
            self._memory.append(pa.concat_batches([*partial_chunks, encoded]))
        batches = [*cache.filter(word_indices.is_valid()).to_batches(), encoded]
        return pa.concat_batches(batches).take(np.argsort(np.append(hits, misses)))

    def _encode_words(self, words: pa.Array) -> pa.RecordBatch:
        """Return each space-prefixed word with its A and B ids and whether both round-trip."""
        strings = words.to_numpy(zero_copy_only=False)
        a_ids = (self._a.encode(word, add_special_tokens=False).ids for word in strings)
        b_ids = (self._b.encode(word[1:]) for word in strings)
        id_arrays = [
            pa.array(ids, _ID_LIST_TYPE, size=len(words)) for ids in (a_ids, b_ids)
        ]
        is_lossless = np.ones(len(words), bool)
        for ids, token_bytes in zip(id_arrays, self._spellings):
            tokens = pa.ListArray.from_arrays(ids.offsets, token_bytes.take(ids.values))
            matches = pc.equal(pc.binary_join(tokens, b""), words.cast(pa.binary()))
            is_lossless &= matches.to_numpy(zero_copy_only=False)
        return pa.record_batch(
            [words, *id_arrays, is_lossless], ["word", "a", "b", "is_spelled"]
        )


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
