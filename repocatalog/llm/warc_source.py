"""The `warc` data source for reading and writing web archives as DataFrames.

Columns map to header fields by name, case-insensitively and with `_` replaced by `-`, so
`warc_type` maps to `WARC-Type`. Values are strings or integers. The special columns are `path`,
`headers` (all fields keyed by lowercase name), `block`, and the `http_status` and `payload` parsed
from the block. Filters on header columns are pushed down, and a block is decoded only if its record
passes them and the schema requires it.

Tasks open files through PyArrow, so the location must be accessible to it from every executor.
"""

import io
import operator
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, datasource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from repocatalog.functions.sql import Sql
from repocatalog.llm.warc_records import (
    Headers,
    encode_record,
    gzip_member,
    read_records,
    parse_http_response,
)
from repocatalog.llm.warc_sections import ArchiveSplit
from repocatalog.runtime.folders import Folder
from repocatalog.runtime.session import register_module_by_value

register_module_by_value(__name__)

RECORD_SCHEMA = (
    "warc_type string, warc_record_id string, warc_target_uri string, warc_date string,"
    " warc_payload_digest string, warc_refers_to string, content_type string,"
    " content_length bigint, headers map<string, string>, http_status int, payload binary,"
    " path string"
)
FILE_BYTES = 128 << 20
PARTITION_BYTES = 128 << 20

_BLOCK_COLUMNS = {"block", "http_status", "payload"}
_NON_HEADER_COLUMNS = {"path", "headers", *_BLOCK_COLUMNS}
_BATCH_BYTES = 8 << 20
_BATCH_ROWS = 4096
_BUFFER_BYTES = 1 << 20
# Minimum target split size when splitting archives only to increase parallelism.
_SMALL_SPLIT_BYTES = 4 << 20
_ARCHIVE_SUFFIXES = (".warc", ".warc.gz")
_STAGING_SUFFIX = ".draft"

_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession, location: str, schema: str = RECORD_SCHEMA, where: Sql = "true"
) -> DataFrame:
    """Read records matching `where` from an archive or all `.warc[.gz]` files under a directory.

    Missing fields and unparseable integer fields are null. A directory with no archives produces
    an empty DataFrame. A corrupt archive fails the job with an error that includes its path.
    """
    _register_data_source(spark)
    options = {
        "partitionBytes": spark._jsparkSession.sessionState()
        .conf()
        .filesMaxPartitionBytes(),
        "minPartitions": spark.sparkContext.defaultParallelism,
    }
    reader = spark.read.format(WarcDataSource.name()).schema(schema).options(**options)
    records = reader.load(Folder(spark, location).uri).where(where)
    # Spark 4.1 reuses one reader per loaded source, so a filter pushed down by one query would leak
    # into the next. This non-deterministic predicate blocks pushdown of any later filters.
    return records.where("spark_partition_id() >= 0")


def write_warc(
    records: DataFrame,
    location: str,
    file_bytes: int = FILE_BYTES,
    compress: bool = True,
) -> None:
    """Append the `headers` and `block` columns to a directory as archives of about `file_bytes`.

    Files are committed only after every task has succeeded, so task retries do not create
    duplicates. Null headers and blocks are treated as empty.
    """
    spark = records.sparkSession
    _register_data_source(spark)
    writer = (
        records.select("headers", "block")
        .write.format(WarcDataSource.name())
        .mode("append")
    )
    writer.options(fileBytes=file_bytes, compress=compress).save(
        Folder(spark, location).uri
    )


def _register_data_source(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


class WarcDataSource(datasource.DataSource):
    """Spark data source for WARC files.

    Read options: `partitionBytes`, `minPartitions`. Write options: `fileBytes`, `compress`.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("Archives are only ever added; write with mode 'append'.")
        return WarcWriter(self.options)


@dataclass(frozen=True)
class _ByteRange:
    path: str
    start: int
    end: int

    @property
    def size(self) -> int:
        return self.end - self.start


def _split_byte_ranges(
    archive: fs.FileInfo, split_bytes: float
) -> Iterator[_ByteRange]:
    """Divide an archive into equal byte ranges of about `split_bytes`.

    Uncompressed archives are not split, because offset 0 is their only reliable record boundary.
    """
    n_ranges = (
        max(round(archive.size / split_bytes), 1) if archive.extension == "gz" else 1
    )
    bounds = (archive.size * n // n_ranges for n in range(n_ranges + 1))
    return (_ByteRange(archive.path, start, end) for start, end in pairwise(bounds))


class WarcReader(datasource.DataSourceReader):
    """Splits large files, bin-packs small ones, and filters on headers before reading blocks."""

    def __init__(self, schema: StructType, options: Mapping[str, str]):
        self._uri = options["path"]
        self._partition_bytes = int(options.get("partitionBytes", PARTITION_BYTES))
        self._min_partitions = int(options.get("minPartitions", 1))
        self._schema = to_arrow_schema(schema)
        self._is_number = {
            field.name: isinstance(field.dataType, IntegralType)
            for field in schema
            if field.name not in _NON_HEADER_COLUMNS
        }
        self._reads_blocks = not _BLOCK_COLUMNS.isdisjoint(schema.names)
        self._conditions: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        self._conditions = [
            condition for condition in filters if self._is_on_header(condition)
        ]
        return [condition for condition in filters if not self._is_on_header(condition)]

    def partitions(self) -> list[datasource.InputPartition]:
        archives = self._archives()
        total_bytes = sum(archive.size for archive in archives)
        target_bytes = min(self._partition_bytes, total_bytes / self._min_partitions)
        split_bytes = min(self._partition_bytes, max(target_bytes, _SMALL_SPLIT_BYTES))
        splits = chain.from_iterable(
            _split_byte_ranges(archive, split_bytes) for archive in archives
        )
        groups, group_bytes = [[]], 0
        for split in sorted(
            splits, key=lambda split: (-split.size, split.path, split.start)
        ):
            if group_bytes and group_bytes + split.size > target_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(split)
            group_bytes += split.size
        return [datasource.InputPartition(group) for group in groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            n_bytes += len(row["block"] or b"")
            if n_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, n_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _archives(self) -> list[fs.FileInfo]:
        file_system, path = fs.FileSystem.from_uri(self._uri)
        if (file_info := file_system.get_file_info(path)).is_file:
            return [file_info]
        entries = file_system.get_file_info(fs.FileSelector(path, recursive=True))
        return [
            file
            for file in entries
            if file.is_file and file.path.endswith(_ARCHIVE_SUFFIXES)
        ]

    def _rows(self, split: _ByteRange) -> Iterator[dict[str, Any]]:
        file_system, _ = fs.FileSystem.from_uri(self._uri)
        with file_system.open_input_file(split.path) as file:
            stream = io.BufferedReader(
                ArchiveSplit(file, split.start, split.end), _BUFFER_BYTES
            )
            try:
                for headers, block in read_records(stream, self._needs_block):
                    if block is not None or self._is_wanted(headers):
                        yield self._row(split.path, headers, block)
            except (ValueError, EOFError, zlib.error) as error:
                raise ValueError(f"Damaged archive {split.path}: {error}") from error

    def _row(self, path: str, headers: Headers, block: bytes | None) -> dict[str, Any]:
        row = {column: self._field(headers, column) for column in self._is_number}
        if block is not None:
            row["http_status"], row["payload"] = parse_http_response(headers, block)
        return row | {"path": path, "headers": headers, "block": block}

    def _field(self, headers: Headers, column: str) -> str | int | None:
        value = headers.get(column.lower().replace("_", "-"))
        if value is None or not self._is_number[column]:
            return value
        return int(value) if value.removeprefix("-").isdecimal() else None

    def _needs_block(self, headers: Headers) -> bool:
        return self._reads_blocks and self._is_wanted(headers)

    def _is_wanted(self, headers: Headers) -> bool:
        return all(self._holds(condition, headers) for condition in self._conditions)

    def _is_on_header(self, condition: datasource.Filter) -> bool:
        if isinstance(condition, datasource.Not):
            return self._is_on_header(condition.child)
        supported_types = (*_COMPARISONS, datasource.IsNull, datasource.IsNotNull)
        return (
            isinstance(condition, supported_types)
            and condition.attribute[0] in self._is_number
        )

    def _holds(self, condition: datasource.Filter, headers: Headers) -> bool | None:
        """Evaluate a filter against the headers using SQL three-valued logic."""
        if isinstance(condition, datasource.Not):
            child_result = self._holds(condition.child, headers)
            return None if child_result is None else not child_result
        value = self._field(headers, condition.attribute[0])
        if isinstance(condition, datasource.IsNull | datasource.IsNotNull):
            return (value is None) == isinstance(condition, datasource.IsNull)
        return (
            None
            if value is None
            else _COMPARISONS[type(condition)](value, condition.value)
        )


@dataclass
class _StagedFiles(datasource.WriterCommitMessage):
    paths: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Stages uniquely named files per task attempt and renames the successful ones on commit."""

    def __init__(self, options: Mapping[str, str]):
        self._uri = options["path"]
        self._file_bytes = int(options.get("fileBytes", FILE_BYTES))
        self._compress = options.get("compress", "true").lower() == "true"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _StagedFiles:
        file_system, output_dir = fs.FileSystem.from_uri(self._uri)
        file_system.create_dir(output_dir)
        suffix = ".warc.gz" if self._compress else ".warc"
        records, paths = self._encoded(iterator), []
        for first_record in records:
            paths.append(
                f"{output_dir.rstrip('/')}/{uuid.uuid4().hex}{suffix}{_STAGING_SUFFIX}"
            )
            with file_system.open_output_stream(paths[-1], None, _BUFFER_BYTES) as file:
                n_bytes = file.write(first_record)
                while n_bytes < self._file_bytes and (record := next(records, None)):
                    n_bytes += file.write(record)
        return _StagedFiles(paths)

    def commit(self, messages: list[_StagedFiles | None]) -> None:
        file_system, output_dir = fs.FileSystem.from_uri(self._uri)
        file_system.create_dir(output_dir)
        for staged_path in self._drafts(messages):
            file_system.move(staged_path, staged_path.removesuffix(_STAGING_SUFFIX))

    def abort(self, messages: list[_StagedFiles | None]) -> None:
        file_system, _ = fs.FileSystem.from_uri(self._uri)
        for staged_path in self._drafts(messages):
            if file_system.get_file_info(staged_path).is_file:
                file_system.delete_file(staged_path)

    def _encoded(self, batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            for headers, block in zip(batch["headers"], batch["block"]):
                record = encode_record(headers.as_py() or (), block.as_py() or b"")
                yield gzip_member(record) if self._compress else record

    @staticmethod
    def _drafts(messages: list[_StagedFiles | None]) -> Iterator[str]:
        return (path for message in messages if message for path in message.paths)
