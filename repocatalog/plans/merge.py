"""Merge one catalog into another, for example after harvesting collections separately."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from repocatalog.functions.sql import columns
from repocatalog.operators.balance import join_aggregate
from repocatalog.operators.entities import assign_next_ids
from repocatalog.runtime.session import run_concurrently
from repocatalog.sources.catalog import open_catalog
from repocatalog.sources.store import Change, Snapshot, open_store
from repocatalog.sources.tables import (
    DIMENSIONS,
    THESIS,
    THESIS_METADATA,
    Dimension,
    Table,
)


@dataclass(frozen=True)
class MergeReport:
    """The target catalog before and after a merge."""

    before: Snapshot
    after: Snapshot


def merge_catalogs(
    spark: SparkSession, source_folder: str, target_folder: str
) -> MergeReport:
    """Atomically insert the theses, records, people and keywords missing from the target.

    An item whose metadata record is inserted also gets the source's links, remapped to the target's
    person and keyword ids. Nothing else in the target changes, so the merge is idempotent. The
    source is not modified, and its listings without an id are skipped.
    """
    source = open_store(spark, source_folder)
    change = open_catalog(spark, target_folder).begin()

    def find_new_rows(table: Table) -> DataFrame:
        source_rows = source.read(table).dropna(subset=table.key)
        return source_rows.join(change.base.read(table), table.key, "left_anti")

    new_records = find_new_rows(THESIS_METADATA)
    run_concurrently(
        spark,
        partial(change.append, THESIS, find_new_rows(THESIS)),
        partial(change.append, THESIS_METADATA, new_records),
        *(
            partial(_merge_dimension, change, source, dimension, new_records)
            for dimension in DIMENSIONS
        ),
    )
    return MergeReport(change.base, change.commit())


def _merge_dimension(
    change: Change, source: Snapshot, register: Dimension, items: DataFrame
) -> None:
    """Insert new dimension entries in source id order, then remap the items' links to target ids."""
    # Struct equality is null-safe for fields, so keys with an unknown birth year still match.
    natural_key = struct(*register.identity)

    def read_target_ids() -> DataFrame:
        grouped = change.read(register.entries).groupBy(natural_key.alias("identity"))
        return grouped.agg(*columns(target_id="min(id)"))

    source_entries = source.read(register.entries).withColumn("identity", natural_key)
    unmatched = source_entries.join(read_target_ids(), "identity", "left_anti").groupBy(
        "identity"
    )
    new_entries = unmatched.agg(*columns(entry="min_by(struct(*), id)")).select(
        "entry.*"
    )
    last_ids = change.read_last_ids(register.entries)
    change.append(register.entries, assign_next_ids(new_entries, last_ids, "id"))

    id_mapping = source_entries.join(read_target_ids(), "identity").selectExpr(
        f"id AS {register.reference}", "target_id"
    )
    links = source.read(register.links).join(items, "thesis_id", "left_semi")
    remapped_links = join_aggregate(links, id_mapping, register.reference).withColumn(
        register.reference, col("target_id")
    )
    grouped_links = remapped_links.groupBy(
        [name for name in register.links.columns if name != "sort_order"]
    )
    change.replace(
        register.links, items, grouped_links.agg(*columns(sort_order="min(sort_order)"))
    )
