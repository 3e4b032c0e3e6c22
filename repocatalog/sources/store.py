"""A directory of Parquet tables with atomic multi-table commits.

Rows are written to new, immutable subdirectories (parts). A transaction commits by publishing a
small versioned manifest that lists the parts of every table. A job that fails before committing
leaves only unreferenced files, so readers never see partial writes and a restart needs no
recovery. Only one writer is supported at a time: if two share a base version, the second fails.
"""

import json
import re
from dataclasses import astuple, dataclass, field
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from repocatalog.operators.balance import join_aggregate
from repocatalog.operators.prefilter import Keys
from repocatalog.runtime.folders import Folder
from repocatalog.runtime.session import run_concurrently
from repocatalog.sources import layout
from repocatalog.sources.tables import Table

# Minimum number of similarly sized recent parts that triggers compaction.
MERGE_FAN_IN = 4

# Values of a table's `order` column, or a DataFrame containing that column.
LookupKeys = DataFrame | Keys


@dataclass(frozen=True)
class Snapshot:
    """A read-only view of a store's tables at a specific version."""

    spark: SparkSession
    folder: str
    version: int = 0
    # Schema and storage options per table.
    declared: dict[str, list] = field(default_factory=dict)
    # Paths per table of data parts and of tombstones (keys whose earlier rows are deleted).
    parts: dict[str, list[str]] = field(default_factory=dict)
    retired: dict[str, list[str]] = field(default_factory=dict)
    # Row count and maximum `id` per part. Not tracked for external (adopted) parts.
    sizes: dict[str, int] = field(default_factory=dict)
    largest_ids: dict[str, int] = field(default_factory=dict)
    # Last committed batch ID per stream.
    batches: dict[str, int] = field(default_factory=dict)

    @property
    def tables(self) -> list[Table]:
        """The tables declared in this snapshot."""
        return [
            Table(name, *declaration) for name, declaration in self.declared.items()
        ]

    @property
    def locations(self) -> set[str]:
        """The paths of all data and tombstone parts referenced by this snapshot."""
        return set(chain(*self.parts.values(), *self.retired.values()))

    def read(self, table: Table, keys: LookupKeys | None = None) -> DataFrame:
        """Read a table with its declared schema. The result is empty if it was never written.

        `keys` enables best-effort pruning: when many rows do not match, most of them are skipped.
        """
        return self._live_rows(table, self.parts.get(table.name, []), keys)

    def read_last_ids(self, table: Table) -> DataFrame:
        """Return a subset of `id`s that includes the maximum, for a table with no tombstones.

        Only external files are scanned, and only where their statistics show a larger ID.
        """
        parts = self.parts.get(table.name, [])
        external_ids = self._scan(
            [part for part in parts if part not in self.largest_ids], "id bigint"
        )
        if not (
            max_ids := [
                self.largest_ids[part] for part in parts if part in self.largest_ids
            ]
        ):
            return external_ids
        return external_ids.filter(f"id > {max(max_ids)}L").union(
            self.spark.sql(f"SELECT {max(max_ids)}L")
        )

    def _live_rows(
        self, table: Table, parts: list[str], keys: LookupKeys | None
    ) -> DataFrame:
        tombstone_parts = self.retired.get(table.name)
        schema = (
            f"{table.schema}, written_in bigint" if tombstone_parts else table.schema
        )
        keys = Keys.of(keys, table.order) if parts and keys is not None else None
        df = self._scan(parts, schema, keys, table.order, table.has_pages)
        if not tombstone_parts:
            return df
        tombstones = self._scan(
            tombstone_parts, _tombstone_table(table).schema, keys, "retired_key"
        )
        is_deleted = (
            f"{table.key} = retired_key AND coalesce(written_in, 0) < retired_in"
        )
        return join_aggregate(df, tombstones, expr(is_deleted), "left_anti").drop(
            "written_in"
        )

    def read_added(self, table: Table, since: "Snapshot") -> DataFrame:
        """Read only the parts added to a table since an earlier snapshot."""
        previous_parts = set(since.parts.get(table.name, []))
        parts = [
            part
            for part in self.parts.get(table.name, [])
            if part not in previous_parts
        ]
        return self._scan(parts, table.schema)

    def is_scattered(self, table: Table) -> bool:
        """Return whether the table is fragmented, i.e. has multiple parts or any tombstones."""
        return len(self.parts.get(table.name, [])) > 1 or table.name in self.retired

    def is_clustered(self, table: Table) -> bool:
        """Return whether the table has the layout produced by `Change.cluster`."""
        all_clustered = all(
            "/clustered-v" in part for part in self.parts.get(table.name, [])
        )
        return not self.is_scattered(table) and (all_clustered or not table.order)

    def begin(self) -> "Change":
        """Begin a transaction based on this snapshot."""
        return Change(self)

    def _scan(
        self,
        parts: list[str],
        schema: str,
        keys: Keys | None = None,
        key: str | None = None,
        keys_first: bool = False,
    ) -> DataFrame:
        locations = [
            self.folder + part[1:] if part.startswith("./") else part for part in parts
        ]
        return layout.scan_parts(self.spark, locations, schema, keys, key, keys_first)


class Change:
    """A transaction, isolated until `commit`. Different tables may be written concurrently."""

    def __init__(self, base: Snapshot):
        self.base = base
        manifest = json.loads(_serialize_manifest(base))
        self._draft = Snapshot(base.spark, base.folder, base.version + 1, **manifest)

    def read(self, table: Table, keys: LookupKeys | None = None) -> DataFrame:
        """Like `Snapshot.read`, but including this transaction's uncommitted writes."""
        return self._draft.read(table, keys)

    def read_last_ids(self, table: Table) -> DataFrame:
        """Like `Snapshot.read_last_ids`, but including this transaction's uncommitted writes."""
        return self._draft.read_last_ids(table)

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        self._draft.declared[table.name] = list(astuple(table)[1:])
        self._draft.parts.setdefault(table.name, [])

    def adopt(self, table: Table, location: str) -> None:
        """Register external Parquet data with a table without copying it. It must stay in place."""
        self._add_part(table, Folder(self.base.spark, location).absolute_location)

    def append(self, table: Table, df: DataFrame, n_expected: int | None = None) -> int:
        """Append rows to a table (see `layout` for the file layout) and return the row count.

        If the table has a `lookup`, rows are counted first unless `n_expected` gives an estimate.
        """
        n_files = 1
        if table.lookup:
            n_expected = df.count() if n_expected is None else n_expected
            n_files = layout.compute_file_count(table, n_expected)
        if n_files > 1:
            df = layout.clustered(table, self._as_stored(table, df), n_files)
        return self._append(table, "rows", df, n_expected, n_files)

    def retire(self, table: Table, keys: LookupKeys) -> int:
        """Delete committed rows by key and return the number of keys that matched.

        Only the table's key column is read, and only tombstones are written. Readers filter out
        the deleted rows until the table is next overwritten.
        """
        if not self.base.parts.get(table.name):
            return 0
        keys = Keys.of(keys, table.key)
        existing_keys = self.base.read(table, keys).select(table.key).distinct()
        matched_keys = existing_keys.join(
            keys.rows.toDF(table.key), table.key, "left_semi"
        )
        tombstone_exprs = (
            f"{table.key} AS retired_key",
            f"{self._draft.version}L AS retired_in",
        )
        part, n_keys = self._write(
            _tombstone_table(table),
            "retired",
            matched_keys.selectExpr(*tombstone_exprs),
        )
        if n_keys:
            self._draft.retired.setdefault(table.name, []).append(part)
        return n_keys

    def replace(
        self,
        table: Table,
        keys: LookupKeys,
        df: DataFrame,
        n_expected: int | None = None,
    ) -> int:
        """Delete committed rows matching `keys`, append `df`, and return the appended row count."""
        steps = (
            partial(self.append, table, df, n_expected),
            partial(self.retire, table, keys),
        )
        return run_concurrently(self.base.spark, *steps)[0]

    def overwrite(self, table: Table, df: DataFrame) -> int:
        """Overwrite a table with `df` and return the row count."""
        self._clear(table)
        return self.append(table, df)

    def cluster(self, table: Table, df: DataFrame, n_rows: int, max_files: int) -> int:
        """Like `overwrite`, but cluster the rows so that each key maps to a single file."""
        self._clear(table)
        n_files = min(layout.compute_file_count(table, n_rows), max_files)
        clustered_df = layout.clustered(table, df, n_files)
        return self._append(table, "clustered", clustered_df, n_rows, n_files)

    def merge_recent_parts(self) -> None:
        """Compact the small, recently written parts of every table, dropping deleted rows.

        A part is only compacted with newer parts totaling at least half its size. This keeps both
        the part count and write amplification logarithmic under frequent small commits.
        """
        run_concurrently(
            self.base.spark,
            *(partial(self._merge, table) for table in self.base.tables),
        )

    def mark_batch(self, query_id: str, batch_id: int) -> None:
        """Record the streaming micro-batch that this transaction contains."""
        self._draft.batches[query_id] = batch_id

    def commit(self) -> Snapshot:
        """Commit all writes atomically. A no-op transaction does not create a new version."""
        draft = self._draft
        for part in draft.sizes.keys() - draft.locations:
            del draft.sizes[part]
            draft.largest_ids.pop(part, None)
        if _serialize_manifest(draft) == _serialize_manifest(self.base):
            return self.base
        manifest_dir, manifest_names = list_manifests(draft.spark, draft.folder)
        if max(manifest_names, default=0) != self.base.version:
            raise FileExistsError(
                f"{draft.folder} has changed since version {self.base.version}."
            )
        manifest_dir.publish_text(
            f"{draft.version:010d}.json", _serialize_manifest(draft)
        )
        return draft

    def _merge(self, table: Table) -> None:
        draft = self._draft
        if recent_parts := self._take_recent(draft.parts[table.name]):
            n_rows = sum(map(draft.sizes.get, recent_parts))
            n_files = layout.compute_file_count(table, n_rows)
            compacted_df = layout.clustered(
                table, draft._live_rows(table, recent_parts, keys=None), n_files
            )
            if not draft.parts[table.name]:
                self._clear(table)
            self._append(table, "rows", compacted_df, n_rows, n_files)
        if recent_parts := self._take_recent(draft.retired.get(table.name, [])):
            tombstones_by_key = draft._scan(
                recent_parts, _tombstone_table(table).schema
            ).groupBy("retired_key")
            latest_tombstones = tombstones_by_key.agg(
                F.max("retired_in").alias("retired_in")
            )
            part, _ = self._write(_tombstone_table(table), "retired", latest_tombstones)
            draft.retired[table.name].append(part)

    def _take_recent(self, parts: list[str]) -> list[str]:
        """Remove and return the trailing parts that are due for compaction, if any."""
        start, n_newer_rows = len(parts), 0
        for index in reversed(range(len(parts))):
            if not (n_rows := self._draft.sizes.get(parts[index])):
                break
            start = index if n_rows <= 2 * n_newer_rows else start
            n_newer_rows += n_rows
        recent_parts = parts[start:] if len(parts) - start >= MERGE_FAN_IN else []
        del parts[len(parts) - len(recent_parts) :]
        return recent_parts

    def _add_part(self, table: Table, part: str) -> None:
        self.create(table)
        self._draft.parts[table.name].append(part)

    def _clear(self, table: Table) -> None:
        self._draft.retired.pop(table.name, None)
        self._draft.parts.get(table.name, []).clear()

    def _as_stored(self, table: Table, df: DataFrame) -> DataFrame:
        columns = [
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in table.column_types.items()
        ]
        if table.key and self.base.parts.get(table.name):
            columns.append(f"{self._draft.version}L AS written_in")
        return df.selectExpr(*columns)

    def _append(
        self,
        table: Table,
        prefix: str,
        df: DataFrame,
        n_expected: int | None,
        n_files: int,
    ) -> int:
        if n_expected == 0:
            return 0
        output_df = self._as_stored(table, df)
        part, n_rows = self._write(table, prefix, output_df, n_expected, n_files)
        if n_rows:
            self._add_part(table, part)
        return n_rows

    def _write(
        self,
        table: Table,
        prefix: str,
        df: DataFrame,
        n_expected: int | None = None,
        n_files: int = 1,
    ) -> tuple[str, int]:
        draft = self._draft
        table_dir = Folder(draft.spark, f"{draft.folder}/{table.name}")
        name = table_dir.claim(
            f"{prefix}-v{draft.version}", layout.part_name_suffix(table, n_files)
        )
        n_rows, max_id = layout.write_part(
            table, df, f"{table_dir.location}/{name}", n_expected
        )
        part = f"./{table.name}/{name}"
        draft.sizes[part] = n_rows
        if max_id is not None:
            draft.largest_ids[part] = max_id
        return part, n_rows


def open_store(
    spark: SparkSession, folder: str, version: int | None = None
) -> Snapshot:
    """Load a snapshot of a store, by default the latest version. A new store is at version 0."""
    folder = str(folder).rstrip("/")
    manifest_dir, manifest_names = list_manifests(spark, folder)
    version = max(manifest_names, default=0) if version is None else version
    manifest = (
        json.loads(manifest_dir.read_text(manifest_names[version])) if version else {}
    )
    return Snapshot(spark, folder, version, **manifest)


def list_manifests(spark: SparkSession, folder: str) -> tuple[Folder, dict[int, str]]:
    """Return a store's manifest directory and a mapping of version to manifest file name."""
    manifest_dir = Folder(spark, f"{folder}/versions")
    matches = (re.fullmatch(r"([0-9]+)\.json", name) for name in manifest_dir.names())
    return manifest_dir, {int(match[1]): match[0] for match in matches if match}


def _tombstone_table(table: Table) -> Table:
    schema = f"retired_key {table.column_types[table.key]}, retired_in bigint"
    return Table(table.name, schema, key="retired_key")


def _serialize_manifest(snapshot: Snapshot) -> str:
    sections = ("declared", "parts", "retired", "sizes", "largest_ids", "batches")
    manifest = {name: getattr(snapshot, name) for name in sections}
    return json.dumps(manifest, indent=1, sort_keys=True)
