"""Repair audit findings. All tables are updated atomically, and removed rows are quarantined."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame

from repocatalog.functions.sql import columns, alias_expressions, quote
from repocatalog.plans.load import prepare_work_list
from repocatalog.runtime.scratch import checkpoint
from repocatalog.runtime.session import run_concurrently
from repocatalog.site_profile import DEFAULT_SITE, Site
from repocatalog.sources.catalog import open_catalog
from repocatalog.sources.store import Change, Snapshot
from repocatalog.sources.tables import (
    CATALOG_TABLES,
    DIMENSIONS,
    THESIS,
    THESIS_METADATA,
    Dimension,
    Table,
)


@dataclass(frozen=True)
class RepairReport:
    """The repaired catalog, and the `action` taken for each `relation` and `id`.

    `n_rows` is the number of rows removed or, for an item that had no links, its new link count.
    """

    catalog: Snapshot
    actions: DataFrame


def get_quarantine_table(table: Table) -> Table:
    """Return the quarantine table for rows removed from `table`, with an added `action` column."""
    return Table(f"removed_{table.name}", f"{table.schema}, action string")


def repair_catalog(
    captures: DataFrame,
    catalog_folder: str,
    cache_folder: str,
    site: Site = DEFAULT_SITE,
) -> RepairReport:
    """Repair a catalog in three steps, each applied to the result of the previous one.

    1. Remove listings with a null id (`null_id`) and links that reference a missing record, person
       or keyword (`dangling`).
    2. Reload records that have no links, in id order (`reloaded`). Records with no available page
       are left unchanged (`needs_page`).
    3. Remove people and keywords that no link references (`unused`).
    """
    spark = captures.sparkSession
    change = open_catalog(spark, catalog_folder).begin()
    run_concurrently(
        spark,
        partial(_remove_null_ids, change),
        *(
            partial(_remove_dangling_links, change, dimension)
            for dimension in DIMENSIONS
        ),
    )
    records = change.read(THESIS_METADATA).selectExpr(
        "thesis_id", "thesis_id AS item_seq"
    )
    unlinked = checkpoint(
        records.join(_count_links_per_item(change), "thesis_id", "left_anti")
    )
    if unlinked.n_rows:
        with prepare_work_list(
            change, unlinked.rows, captures, cache_folder, site
        ) as prepared_load:
            prepared_load.write()
    run_concurrently(
        spark,
        *(
            partial(_remove_unused_entities, change, dimension)
            for dimension in DIMENSIONS
        ),
    )
    repaired = change.commit()
    return RepairReport(
        repaired, _summarize_actions(change.base, repaired, unlinked.rows)
    )


def _remove_null_ids(change: Change) -> None:
    thesis = change.read(THESIS)
    if _quarantine_rows(change, THESIS, thesis.filter("id IS NULL"), "null_id"):
        change.overwrite(THESIS, thesis.filter("id IS NOT NULL"))


def _remove_dangling_links(change: Change, register: Dimension) -> None:
    """Quarantine dangling links, rewriting only the links of the affected items."""
    items = change.read(THESIS_METADATA).selectExpr("thesis_id", "true AS has_item")
    entity_exprs = (f"id AS {register.reference}", "true AS has_entry")
    entities = change.read(register.entries).selectExpr(*entity_exprs)
    links = change.read(register.links).join(items, "thesis_id", "left")
    flagged_links = links.join(entities, register.reference, "left")
    dangling_links = checkpoint(
        flagged_links.filter("(has_item AND has_entry) IS NULL")
    ).rows
    if _quarantine_rows(change, register.links, dangling_links, "dangling"):
        valid_links = flagged_links.filter("has_item AND has_entry").join(
            dangling_links, "thesis_id", "left_semi"
        )
        change.replace(register.links, dangling_links, valid_links)


def _remove_unused_entities(change: Change, register: Dimension) -> None:
    entities = change.read(register.entries)
    references = change.read(register.links).selectExpr(f"{register.reference} AS id")
    used_ids = checkpoint(references.distinct())
    if _quarantine_rows(
        change,
        register.entries,
        entities.join(used_ids.lookup, "id", "left_anti"),
        "unused",
    ):
        change.overwrite(
            register.entries, entities.join(used_ids.lookup, "id", "left_semi")
        )


def _quarantine_rows(change: Change, table: Table, df: DataFrame, action: str) -> int:
    return change.append(
        get_quarantine_table(table),
        df.selectExpr("*", *alias_expressions(action=quote(action))),
    )


def _count_links_per_item(catalog: Snapshot | Change) -> DataFrame:
    """Return the link count `n_links` for each `thesis_id` that has links."""
    links = (
        catalog.read(dimension.links).select("thesis_id") for dimension in DIMENSIONS
    )
    return (
        reduce(DataFrame.union, links)
        .groupBy("thesis_id")
        .agg(*columns(n_links="count(*)"))
    )


def _summarize_actions(
    before: Snapshot, after: Snapshot, unlinked: DataFrame
) -> DataFrame:
    quarantined = (
        after.read_added(get_quarantine_table(table), before).selectExpr(
            *alias_expressions(relation=quote(table.name), id=table.columns[0]),
            "action",
        )
        for table in CATALOG_TABLES
    )
    removals = reduce(DataFrame.union, quarantined).groupBy("relation", "id", "action")
    records = after.read_added(THESIS_METADATA, before)
    reloaded = records.selectExpr("thesis_id", "'reloaded' AS action")
    link_counts = _count_links_per_item(after)
    items = unlinked.join(reloaded, "thesis_id", "left").join(
        link_counts, "thesis_id", "left"
    )
    return removals.agg(*columns(n_rows="count(*)")).union(
        items.selectExpr(
            quote(THESIS_METADATA.name),
            "thesis_id",
            "coalesce(action, 'needs_page')",
            "coalesce(n_links, 0)",
        )
    )
