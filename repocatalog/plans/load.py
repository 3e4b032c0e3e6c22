"""Pass two: load metadata, people and keywords from item pages into the catalog.

Each page is parsed once. The five tables are then updated atomically, so an item is always either
fully loaded or still pending.
"""

import logging
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from repocatalog.functions import urls
from repocatalog.functions.sql import alias_expressions
from repocatalog.operators import entities
from repocatalog.operators.balance import spread
from repocatalog.operators.prefilter import Keys, bloom_prefilter
from repocatalog.operators.records import (
    explode_keyword_mentions,
    explode_person_mentions,
    parse_records,
)
from repocatalog.operators.work_lists import get_pending_items, get_requested_items
from repocatalog.runtime.scratch import checkpoint, staged
from repocatalog.runtime.session import run_concurrently
from repocatalog.site_profile import DEFAULT_SITE, Site
from repocatalog.sources.catalog import MISSING_PAGES, open_catalog
from repocatalog.sources.page_cache import add_first_captures, cached_pages
from repocatalog.sources.page_files import add_item_files
from repocatalog.sources.store import Change, Snapshot, open_store
from repocatalog.sources.tables import (
    KEYWORDS,
    PEOPLE,
    RECORD_FIELDS,
    THESIS,
    THESIS_KEYWORDS,
    THESIS_METADATA,
    THESIS_PEOPLE,
    Table,
)

log = logging.getLogger(__name__)

PEOPLE_COLUMNS = ("author_mentions", "advisor_mentions")
KEYWORD_COLUMNS = ("keywords",)
ALL_COLUMNS = (*RECORD_FIELDS, *PEOPLE_COLUMNS, *KEYWORD_COLUMNS)

_ITEM_COLUMNS = ("thesis_id", "item_seq")


@dataclass(frozen=True)
class LoadReport:
    """The result of pass two. `loaded` has the `thesis_id` of every item loaded in this run."""

    catalog: Snapshot
    loaded: DataFrame
    n_loaded: int
    n_new_people: int
    n_new_keywords: int
    n_missing: int


@dataclass(frozen=True)
class PreparedLoad:
    """The independent writes that store a batch of parsed records. Each returns a row count."""

    change: Change
    writes: dict[str, Callable[[], int]]

    def write(self, *names: str) -> dict[str, int]:
        """Run the named writes (all by default) without committing to the catalog."""
        names = names or tuple(self.writes)
        counts = run_concurrently(
            self.change.base.spark, *(self.writes[name] for name in names)
        )
        return dict(zip(names, counts))

    def run(self) -> LoadReport:
        """Run all writes, then commit them atomically."""
        counts = self.write()
        catalog = self.change.commit()
        report = LoadReport(
            catalog=catalog,
            loaded=catalog.read_added(THESIS_METADATA, self.change.base).select(
                "thesis_id"
            ),
            n_loaded=counts["metadata"],
            n_new_people=counts["people"],
            n_new_keywords=counts["keywords"],
            n_missing=counts.get("missing", 0),
        )
        log.info(
            "Loaded %d items; %d have no page yet", report.n_loaded, report.n_missing
        )
        return report


def load_pending_items(
    captures: DataFrame,
    catalog_folder: str,
    cache_folder: str,
    site: Site = DEFAULT_SITE,
    page_files: str | None = None,
) -> LoadReport:
    """Load every listed thesis that has no metadata yet.

    Each item is read from the page cache, falling back to its `<id>.html` in the `page_files`
    folder and then to its earliest capture; the page is then cached. Items without a page stay
    pending and are recorded in the `missing_pages` table.
    """
    with prepare_pending_load(
        captures, catalog_folder, cache_folder, site, page_files
    ) as prepared:
        return prepared.run()


def prepare_pending_load(
    captures: DataFrame,
    catalog_folder: str,
    cache_folder: str,
    site: Site = DEFAULT_SITE,
    page_files: str | None = None,
) -> AbstractContextManager[PreparedLoad]:
    """Run the read and parse stages of `load_pending_items`, deferring its writes."""
    catalog = open_catalog(captures.sparkSession, catalog_folder)
    work = get_pending_items(catalog.read(THESIS), catalog.read(THESIS_METADATA))
    return prepare_work_list(
        catalog.begin(), work, captures, cache_folder, site, page_files
    )


def reload_items(
    requests: DataFrame,
    captures: DataFrame,
    catalog_folder: str,
    cache_folder: str,
    site: Site = DEFAULT_SITE,
    page_files: str | None = None,
) -> LoadReport:
    """Replace the metadata and links of the items requested by `ids` or `urls`.

    The items need not be listed in `thesis`. Orphaned people and keywords are retained.
    """
    change = open_catalog(captures.sparkSession, catalog_folder).begin()
    work = get_requested_items(requests, site)
    with prepare_work_list(
        change, work, captures, cache_folder, site, page_files
    ) as prepared:
        return prepared.run()


def load_pages(
    pages: DataFrame, catalog_folder: str, site: Site = DEFAULT_SITE
) -> LoadReport:
    """Load a table with one `html` per `thesis_id`, in id order.

    Pass all cached pages and a new folder to rebuild the catalog after the parsing rules change.
    """
    catalog = open_catalog(pages.sparkSession, catalog_folder)
    with staged(parse_records_in_id_order(pages, site=site), "records") as records:
        return prepare_load(catalog.begin(), records).run()


def parse_records_in_id_order(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Parse one page per item into records, using `thesis_id` as the load order."""
    return parse_records(
        spread(pages.selectExpr("*", "thesis_id AS item_seq")), ALL_COLUMNS, site
    )


def prepare_load(
    change: Change,
    records: DataFrame,
    max_items: int | None = None,
    **extra_writes: Callable[[], int],
) -> PreparedLoad:
    """Plan the upserts for `records`, plus any `extra_writes`.

    `max_items` is an upper bound on the number of items in `records`, if known.
    """
    items = Keys(records, "thesis_id", max_items)
    writes = {
        "metadata": partial(change.replace, THESIS_METADATA, items, records),
        "people": partial(replace_people, change, records, items),
        "keywords": partial(replace_keywords, change, records, items),
        "no longer missing": partial(change.retire, MISSING_PAGES, items),
    }
    return PreparedLoad(change, writes | extra_writes)


def add_people(change: Change, records: DataFrame, items: Keys | None = None) -> int:
    """Insert the new people in the records and return the number inserted."""
    mentions = explode_person_mentions(records, "item_seq")
    new_people = _build_new_people(change, mentions, change.read(PEOPLE, mentions))
    return change.append(PEOPLE, new_people, items and items.n_keys)


def add_keywords(change: Change, records: DataFrame, items: Keys | None = None) -> int:
    """Insert the new keywords in the records and return the number inserted."""
    mentions = explode_keyword_mentions(records, "item_seq")
    new_keywords = _build_new_keywords(
        change, mentions, change.read(KEYWORDS, mentions)
    )
    return change.append(KEYWORDS, new_keywords, items and items.n_keys)


def replace_people(
    change: Change, records: DataFrame, items: Keys | None = None
) -> int:
    """Replace each record's person links and return the number of new people inserted."""
    mentions, existing = _lookup_entities(
        change, PEOPLE, explode_person_mentions(records, *_ITEM_COLUMNS)
    )
    new_people = checkpoint(_build_new_people(change, mentions, existing)).rows
    links = entities.link_people(mentions, existing.union(new_people))
    append_people = partial(change.append, PEOPLE, new_people, items and items.n_keys)
    replace_links = partial(change.replace, THESIS_PEOPLE, items or records, links)
    return run_concurrently(records.sparkSession, append_people, replace_links)[0]


def replace_keywords(
    change: Change, records: DataFrame, items: Keys | None = None
) -> int:
    """Replace each record's keyword links and return the number of new keywords inserted."""
    mentions, existing = _lookup_entities(
        change, KEYWORDS, explode_keyword_mentions(records, *_ITEM_COLUMNS)
    )
    new_keywords = checkpoint(_build_new_keywords(change, mentions, existing)).rows
    links = entities.link_keywords(mentions, existing.union(new_keywords))
    append_keywords = partial(
        change.append, KEYWORDS, new_keywords, items and items.n_keys
    )
    replace_links = partial(change.replace, THESIS_KEYWORDS, items or records, links)
    return run_concurrently(records.sparkSession, append_keywords, replace_links)[0]


def _lookup_entities(
    change: Change, table: Table, mentions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the mentions and a superset of the existing entities they reference.

    Both are checkpointed because they are used twice: to assign new ids and to build the links.
    """
    checkpointed = checkpoint(
        mentions, n_names=f"approx_count_distinct({table.lookup})"
    )
    # The approximate count only selects the scan pruning strategy; every strategy finds all keys.
    lookup_keys = Keys(
        checkpointed.rows, table.lookup, checkpointed.measures["n_names"]
    )
    return checkpointed.rows, checkpoint(change.read(table, lookup_keys)).rows


def _build_new_people(
    change: Change, mentions: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return the mentioned people who are not in `existing`, with ids assigned."""
    return entities.build_new_people(mentions, existing, change.read_last_ids(PEOPLE))


def _build_new_keywords(
    change: Change, mentions: DataFrame, existing: DataFrame
) -> DataFrame:
    return entities.build_new_keywords(
        mentions, existing, change.read_last_ids(KEYWORDS)
    )


@contextmanager
def prepare_work_list(
    change: Change,
    work: DataFrame,
    captures: DataFrame,
    cache_folder: str,
    site: Site,
    page_files: str | None = None,
) -> Iterator[PreparedLoad]:
    """Plan the writes that load a work list as part of `change`.

    Uncached pages are written once, to the cache, and all pages are then parsed directly from it.
    Reads of the cache, log and catalog are pruned to roughly the rows that the items need.
    The cache may be committed ahead of the catalog; a restart then reads the same pages from it.
    """
    cache = open_store(captures.sparkSession, cache_folder).begin()
    if cache.base.folder == change.base.folder:
        raise ValueError(
            "The page cache needs a folder of its own, apart from the catalog."
        )
    checkpointed = checkpoint(work)
    work = checkpointed.rows
    item_keys = Keys(checkpointed.rows, "thesis_id", checkpointed.n_rows)
    n_cached = add_item_files(cache, item_keys, page_files) if page_files else 0
    n_cached += add_first_captures(cache, captures, item_keys)

    def commit_cache() -> int:
        cache.commit()
        return n_cached

    pages = bloom_prefilter(cached_pages(cache, item_keys), work, "thesis_id")
    records = parse_records(
        spread(pages.selectExpr("*", "true AS has_page")), ALL_COLUMNS, site
    )
    # Force a sort-merge join: records compress well, so they can look small enough to broadcast.
    with staged(
        work.join(records.hint("merge"), "thesis_id", "left"), "records"
    ) as items:
        item_url = alias_expressions(item_url=urls.item_url("thesis_id", site))
        missing = items.filter("has_page IS NULL").selectExpr("thesis_id", *item_url)
        yield prepare_load(
            change,
            items.filter("has_page"),
            checkpointed.n_rows,
            missing=partial(_record_missing_pages, change, missing),
            cache=commit_cache,
        )


def _record_missing_pages(change: Change, missing: DataFrame) -> int:
    """Append the items not yet in `missing_pages` and return the total row count of `missing`."""
    checkpointed = checkpoint(missing)
    existing = change.base.read(
        MISSING_PAGES, Keys(checkpointed.rows, "thesis_id", checkpointed.n_rows)
    )
    newly_missing = checkpointed.rows.join(existing, "thesis_id", "left_anti")
    change.append(MISSING_PAGES, newly_missing.hint("rebalance"))
    return checkpointed.n_rows
