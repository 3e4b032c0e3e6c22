"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from repocatalog.llm.batches import (
    lengths_to_segment_ids,
    expand_ranges,
    slice_text_batches,
)
from repocatalog.llm.token_encoder import TokenEncoder
from repocatalog.operators.balance import spread
from repocatalog.runtime.session import broadcast_value, register_module_by_value

register_module_by_value(__name__)

TOKEN_ID = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def tokenize_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split it into chunks if it exceeds `max_tokens`.

    Returns one row per chunk with its `doc_id`, chunk index `piece`, token offset `start`, `length`
    and token `ids` as little-endian uint32 values. `tokenizer_path` points to a `tokenizers` JSON
    file, which only needs to exist on the driver.

    Null or empty text produces one chunk containing only `eos_id`. Rows are processed
    independently, including duplicates and rows with a null id. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    encoder = broadcast_value(docs.sparkSession, TokenEncoder(tokenizer_json))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            encoded = encoder.value.encode(batch["text"])
            ids = np.insert(
                np.asarray(encoded.values, TOKEN_ID), encoded.offsets[1:], eos_id
            )
            n_tokens = encoded.value_lengths().to_numpy().astype(np.int64) + 1
            n_chunks = -(-n_tokens // max_tokens)
            row_idx = lengths_to_segment_ids(n_chunks)
            chunk_idx = expand_ranges(np.zeros_like(n_chunks), n_chunks)
            lengths = np.minimum(n_tokens[row_idx] - chunk_idx * max_tokens, max_tokens)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * max_tokens,
                    "length": lengths,
                    "ids": [
                        chunk.tobytes()
                        for chunk in np.split(ids, np.cumsum(lengths)[:-1])
                    ],
                }
            )

    texts = spread(docs.selectExpr("bigint(doc_id) AS doc_id", "text"))
    return texts.mapInArrow(tokenize_batches, _PIECE_SCHEMA)
