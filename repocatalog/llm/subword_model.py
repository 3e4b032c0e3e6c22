"""Feature hashing, SGD updates and prediction for a fastText-style text classifier.

Based on Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). Words, word bigrams
and each word's character n-grams are hashed into buckets whose learned embeddings are averaged.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from repocatalog.llm.batches import (
    code_points,
    lengths_to_offsets,
    lengths_to_segment_ids,
    expand_ranges,
)
from repocatalog.llm.words import split_words
from repocatalog.runtime.session import register_module_by_value

register_module_by_value(__name__)

MAX_NGRAM_LENGTH = 4

# Added once to every text, so that empty texts also have an embedding.
_END_OF_TEXT = 1
# The output layer is updated on every step, so its learning rate is scaled by this factor.
_OUTPUT_LEARNING_RATE = 0.1
_NO_BUCKET = -1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class HashedFeatures:
    """Hashed features for a batch of texts. Subword buckets are computed once per distinct word."""

    def __init__(self, texts: pa.Array, n_buckets: int):
        words = split_words(texts)
        self._n_texts = len(texts)
        self._n_buckets = n_buckets
        self._word_ids = words.ids
        self._text_of_word = lengths_to_segment_ids(words.counts)

        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False).tolist()
        hashes = map(xxhash.xxh3_64_intdigest, map(str.encode, vocabulary))
        word_hashes = np.fromiter(hashes, np.uint64)
        # Concatenate the distinct words, padding each with a space on both sides.
        self._lengths = pc.utf8_length(words.vocabulary).to_numpy() + 2
        self._starts = lengths_to_offsets(self._lengths)[:-1]
        char_codes = code_points("  ".join(["", *vocabulary, ""]))[1:-1]
        self._subwords = list(self._subword_buckets(char_codes, word_hashes))

        # A bigram is keyed by the difference of its word hashes, so all doubled words share a bucket.
        is_same_text = np.diff(self._text_of_word) == 0
        bigram_buckets = self._buckets(np.diff(word_hashes[words.ids])[is_same_text])
        self._others = np.append(bigram_buckets, np.full(len(texts), _END_OF_TEXT))
        self._text_of_other = np.append(
            self._text_of_word[1:][is_same_text], np.arange(len(texts))
        )

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes * _HASH_MULTIPLIER >> 32) * self._n_buckets >> 32).view(
            np.int64
        )

    def _subword_buckets(
        self, char_codes: np.ndarray, word_hashes: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the bucket at each character position, for whole words and then each n-gram size."""
        word_buckets = np.full(len(char_codes), _NO_BUCKET)
        word_buckets[self._starts] = self._buckets(word_hashes)
        yield word_buckets
        remaining_chars = np.repeat(
            self._starts + self._lengths, self._lengths
        ) - np.arange(len(char_codes))
        rolling_hashes = char_codes.astype(np.uint64)
        for size in range(2, MAX_NGRAM_LENGTH + 1):
            rolling_hashes = rolling_hashes * _HASH_MULTIPLIER + np.roll(
                char_codes, 1 - size
            )
            yield np.where(
                remaining_chars >= size, self._buckets(rolling_hashes), _NO_BUCKET
            )

    def mean(self, bucket_values: np.ndarray) -> np.ndarray:
        """Average the per-bucket values over each text's features."""
        padded = np.append(bucket_values, np.float32(0))
        word_sums = np.add.reduceat(
            sum(padded[buckets] for buckets in self._subwords), self._starts
        )
        n_subwords = 1 + sum(
            np.maximum(self._lengths - n, 0) for n in range(1, MAX_NGRAM_LENGTH)
        )
        return self._per_text(word_sums, bucket_values[self._others]) / self._per_text(
            n_subwords, None
        )

    def _per_text(
        self, word_values: np.ndarray, other_values: np.ndarray | None
    ) -> np.ndarray:
        word_totals = np.bincount(
            self._text_of_word, word_values[self._word_ids], self._n_texts
        )
        return word_totals + np.bincount(self._text_of_other, other_values)

    def bags(self) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each text's distinct buckets and their relative frequencies."""
        lengths = self._lengths[self._word_ids]
        positions = expand_ranges(self._starts[self._word_ids], lengths)
        key_offsets = np.repeat(self._text_of_word, lengths) * self._n_buckets
        subwords = (buckets[positions] for buckets in self._subwords)
        subword_keys = [
            (key_offsets + buckets)[buckets != _NO_BUCKET] for buckets in subwords
        ]
        keys = np.concatenate(
            [*subword_keys, self._text_of_other * self._n_buckets + self._others]
        )
        keys, counts = np.unique(keys, return_counts=True)
        text_ids, buckets = np.divmod(keys, self._n_buckets)
        frequencies = counts / np.bincount(text_ids, counts)[text_ids]
        offsets = lengths_to_offsets(np.bincount(text_ids))
        return (
            pa.ListArray.from_arrays(offsets, buckets.astype(np.int32)),
            pa.ListArray.from_arrays(offsets, frequencies.astype(np.float32)),
        )


@dataclass
class SubwordModel:
    """Per-bucket embeddings and a softmax layer that classifies their average."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, n_buckets: int, embedding_dim: int, n_classes: int
    ) -> "SubwordModel":
        """Initialize a model that predicts a uniform distribution over the classes."""
        output = np.random.default_rng(0).normal(
            0, embedding_dim**-0.5, (embedding_dim, n_classes)
        )
        embeddings = np.zeros((n_buckets, embedding_dim), np.float32)
        return cls(
            embeddings, output.astype(np.float32), np.zeros(n_classes, np.float32)
        )

    @property
    def parameters(self) -> np.ndarray:
        """A flattened copy of all model weights."""
        return np.concatenate([self.embeddings.ravel(), self.output.ravel(), self.bias])

    def with_parameters(self, parameters: np.ndarray) -> "SubwordModel":
        """Return a model of the same shape that reads and updates `parameters` in place."""
        embeddings, output, bias = np.split(
            parameters, [self.embeddings.size, -self.bias.size]
        )
        return SubwordModel(
            embeddings.reshape(self.embeddings.shape),
            output.reshape(self.output.shape),
            bias,
        )

    def learn(
        self, buckets: np.ndarray, frequencies: np.ndarray, label: int, rate: float
    ) -> None:
        """Apply one SGD step on the cross-entropy loss of a single text.

        Embedding updates are scaled so that the change in their mean is independent of text length.
        """
        vectors = self.embeddings[buckets]
        hidden = frequencies @ vectors
        error = rate * softmax(hidden @ self.output + self.bias)
        error[label] -= rate
        updates = np.outer(
            frequencies / (frequencies @ frequencies), self.output @ error
        )
        self.embeddings[buckets] = vectors - updates
        self.output -= (
            np.outer(hidden, error) / (1 + hidden @ hidden) * _OUTPUT_LEARNING_RATE
        )
        self.bias -= error * _OUTPUT_LEARNING_RATE

    def bucket_logits(self) -> np.ndarray:
        """Return logits by class and bucket, which can be averaged as the output layer is linear."""
        return np.ascontiguousarray((self.embeddings @ self.output + self.bias).T)


def predict_probabilities(texts: pa.Array, bucket_logits: np.ndarray) -> np.ndarray:
    """Return one row of class probabilities per text."""
    features = HashedFeatures(texts, n_buckets=bucket_logits.shape[1])
    # Softmax is shift-invariant, so use logits relative to class 0 and skip averaging that class.
    relative_logits = [
        features.mean(logits - bucket_logits[0]) for logits in bucket_logits[1:]
    ]
    return softmax(np.column_stack([np.zeros(len(texts)), *relative_logits]))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
