"""Train a subword-embedding classifier on labelled documents and use it to score a corpus.

Training runs on the executors. Each epoch runs stochastic gradient descent (SGD) on every shard
and averages the weight updates. Shard assignment and ordering depend only on the data, so the
model is reproducible across clusters and task retries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repocatalog.functions.sql import columns
from repocatalog.llm.batches import slice_text_batches
from repocatalog.llm.subword_model import (
    HashedFeatures,
    SubwordModel,
    predict_probabilities,
)
from repocatalog.operators.balance import spread
from repocatalog.runtime.scratch import checkpoint
from repocatalog.runtime.session import broadcast_value, register_module_by_value

register_module_by_value(__name__)

_EXAMPLES_PER_SHARD = 2500
_TRAINING_SLICE_BYTES = 1 << 18
# Weight updates are serialized as float16 and split into chunks that are averaged independently.
_UPDATE_SCHEMA = "part bigint, update binary"
_UPDATE_PARTS = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training on the full texts of up to `max_examples` ids, sampled by hash.

    Shards with fewer than `min_steps` examples get multiple passes per epoch. The learning rate
    decays each epoch. The model has `n_buckets` times `dimensions` weights, 8 MB by default.
    """

    max_examples: int = 20_000
    n_buckets: int = 1 << 18
    dimensions: int = 8
    epochs: int = 4
    min_steps: int = 4000
    learning_rate: float = 5.0


def train_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SubwordModel:
    """Train a model to predict the `label` (0 or 1) of each `doc_id` from its `text` alone.

    Labels that are null, invalid or have no matching document are ignored. If an id has multiple
    labels, the lowest is used. With no training examples, the model scores every text 0.5.
    """
    valid_labels = labels.filter("label IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    labels_by_id = valid_labels.groupBy("doc_id")
    deduped_labels = labels_by_id.agg(
        *columns(label="int(min(label))", draw="xxhash64(doc_id)")
    )
    sample = checkpoint(deduped_labels.orderBy("draw").limit(config.max_examples))
    train_df = docs.select("doc_id", "text").join(sample.lookup, "doc_id")
    n_shards = max(math.ceil(sample.n_rows / _EXAMPLES_PER_SHARD), 1)
    shards = checkpoint(
        train_df.repartitionById(n_shards, F.hash("draw"))
        .sortWithinPartitions("draw", "text")
        .mapInArrow(
            partial(_extract_feature_bags, n_buckets=config.n_buckets),
            "buckets array<int>, shares array<float>, label int",
        )
    )
    model = SubwordModel.untrained(config.n_buckets, config.dimensions, n_classes=2)
    if not shards.n_rows:
        return model

    n_passes = math.ceil(config.min_steps * n_shards / shards.n_rows)
    for epoch in range(config.epochs):
        broadcast_model = broadcast_value(docs.sparkSession, model)
        rate = config.learning_rate * (1 - (epoch + 0.5) / config.epochs)
        run_epoch = partial(
            _run_sgd_epoch,
            shared=broadcast_model,
            seed=epoch,
            rate=rate,
            n_passes=n_passes,
        )
        updates_df = shards.rows.mapInArrow(run_epoch, _UPDATE_SCHEMA)
        mean_updates = (
            updates_df.groupBy("part")
            .applyInArrow(_average_updates, _UPDATE_SCHEMA)
            .toArrow()
        )
        update = np.frombuffer(
            b"".join(mean_updates.sort_by("part")["update"].to_pylist()), np.float16
        )
        model = model.with_parameters(model.parameters + update)
        broadcast_model.destroy()
    return model


def score_documents(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Return `doc_id` and `score`, the predicted probability of label 1, for each row of `docs`.

    Null and empty texts are scored as texts with no words. Rows are processed independently, so
    duplicates and rows with a null id are scored normally, and empty input gives empty output.
    Long texts are not truncated. Other columns are ignored.
    """
    broadcast_logits = broadcast_value(docs.sparkSession, model.bucket_logits())

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            scores = predict_probabilities(batch["text"], broadcast_logits.value)[:, 1]
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    texts_df = spread(docs.selectExpr("bigint(doc_id) AS doc_id", "text"))
    return texts_df.mapInArrow(score_batches, "doc_id bigint, score double")


def _extract_feature_bags(
    batches: Iterator[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _TRAINING_SLICE_BYTES):
        buckets, weights = HashedFeatures(batch["text"], n_buckets).bags()
        yield pa.record_batch(
            {"buckets": buckets, "shares": weights, "label": batch["label"]}
        )


def _run_sgd_epoch(
    batches: Iterator[pa.RecordBatch],
    shared: Broadcast,
    seed: int,
    rate: float,
    n_passes: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the weight update from one epoch on one shard, holding one batch in memory at a time."""
    parameters = shared.value.parameters
    model = shared.value.with_parameters(parameters)
    rng = np.random.default_rng(seed)
    for batch in batches:
        examples = [
            (buckets.values.to_numpy(), weights.values.to_numpy(), label.as_py())
            for buckets, weights, label in zip(*batch.columns)
        ]
        for index in rng.permutation(n_passes * len(examples)):
            model.learn(*examples[index % len(examples)], rate)
    chunks = np.array_split(
        np.float16(parameters - shared.value.parameters), _UPDATE_PARTS
    )
    yield pa.record_batch(
        {"part": range(len(chunks)), "update": [chunk.tobytes() for chunk in chunks]}
    )


def _average_updates(shards: pa.Table) -> pa.Table:
    updates = [
        np.frombuffer(update, np.float16) for update in shards["update"].to_pylist()
    ]
    mean = np.float16(np.mean(updates, axis=0, dtype=np.float64))
    return pa.table({"part": shards["part"][:1], "update": [mean.tobytes()]})
