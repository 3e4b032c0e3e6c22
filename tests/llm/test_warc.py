"""Test the WARC data source and the page archive. All pages and archives are synthetic."""

import gzip
import io
import random
import zlib
from collections import Counter
from hashlib import sha256
from itertools import accumulate, batched, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PySparkException

from repocatalog.llm import page_archive, queries
from repocatalog.llm.page_archive import read_archive_inventory, archive_pages
from repocatalog.llm.tables import PAGES
from repocatalog.llm.warc_records import encode_record, gzip_member, read_records
from repocatalog.llm.warc_sections import ArchiveSplit
from repocatalog.llm.warc_source import read_warc, write_warc
from tests.llm.corpus import generate_text, run_sql, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_df,
    collect_sorted_rows,
)

THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\nbot!\r\n\r\n",
    b"WARC/1.0\r\nwarc-type:response\r\nWARC-Target-URI: https://a.test/x\r\nX-Note: two\r\n"
    b"\tlines\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: 37\r\n\r\n"
    b"HTTP/1.1 404 Gone\r\n\r\nWARC/1.0\r\n\r\nbody\r\n\r\n",
    b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: ftp://b.test/\r\n"
    b"Content-Length: 0\r\n\r\n\r\n\r\n",
]
THIRD_PARTY_ARCHIVES = {
    "plain.warc": b"".join(THIRD_PARTY_RECORDS),
    "members.warc.gz": b"".join(map(gzip.compress, THIRD_PARTY_RECORDS)),
    "solid.warc.gz": gzip.compress(b"".join(THIRD_PARTY_RECORDS)),
    "skippable.warc.gz": b"".join(map(gzip_member, THIRD_PARTY_RECORDS)),
}


@pytest.fixture
def foreign(tmp_path):
    for name, content in {**THIRD_PARTY_ARCHIVES, "notes.txt": b"no archive"}.items():
        (tmp_path / name).write_bytes(content)
    return tmp_path


def test_query_matches_sql_on_shared_pages(spark, data_dir):
    expected = run_sql(queries.load_sql("archived_pages"), data_dir)
    assert_same_rows(queries.archived_pages(spark, data_dir), expected)


def test_payload_deduplication_matches_reference(spark, shared_rows, tmp_path):
    pages = [(row["page_id"], row["url"], row["html"]) for row in shared_rows("pages")]
    pages += [
        (sign * (10**6 + n), url, html)
        for sign in (1, -1)
        for n, url, html in pages[::7]
    ]
    archive_pages(make_df(spark, PAGES, pages), str(tmp_path / "archives"))
    first_ids, expected = {}, []
    for page_id, _, html in sorted(pages):
        payload = html.encode()
        first_id = first_ids.setdefault(payload, page_id)
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (page_id, len(payload), sha256(payload).hexdigest(), *type_and_ref)
        )
    inventory_df = read_archive_inventory(spark, str(tmp_path / "archives"))
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert collect_sorted_rows(inventory_df, *columns) == expected


def test_edge_case_pages_round_trip(spark, tmp_path):
    large = generate_text(1, 300_000)
    at_threshold = "é" * 50
    small = "x" * 99
    pages = [
        (5, "http://a.test/", large, "revisit", 3),
        (3, "http://b.test/\r\nWARC-Type: forged", large, "response", None),
        (4, None, large, "revisit", 3),
        (4, None, large, "revisit", 3),
        (None, "u", large, "response", None),
        (-1, "u", at_threshold, "response", None),
        (-1, "u", at_threshold, "response", None),
        (2**62, "u", at_threshold, "revisit", -1),
        (8, "u", small, "response", None),
        (9, "u", small, "response", None),
        (10, "", None, "response", None),
        (11, "u", "\r\n\r\nWARC/1.1\r\n\x00", "response", None),
    ]
    archive_dir = tmp_path / "vefsafn 100%"
    archive_pages(
        with_conflicting_columns(make_df(spark, PAGES, pages)),
        archive_dir,
        file_bytes=500,
    )
    payloads = [(html or "").encode() for _, _, html, _, _ in pages]
    inventory_df = read_archive_inventory(spark, archive_dir)
    assert_same_rows(
        inventory_df,
        [
            dict(
                zip(
                    inventory_df.columns,
                    (page[0], len(payload), sha256(payload).hexdigest(), *page[3:]),
                )
            )
            for page, payload in zip(pages, payloads)
        ],
    )
    responses_df = read_warc(spark, archive_dir, where="warc_type = 'response'")
    assert [row[0] for row in collect_sorted_rows(responses_df, "payload")] == sorted(
        payload for page, payload in zip(pages, payloads) if page[3] == "response"
    )
    archives = list(archive_dir.iterdir())
    assert len(archives) > 1
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in archives
    )


@pytest.mark.parametrize(
    "common", [generate_text(0, 50), None], ids=["copies", "empty"]
)
def test_skewed_payload_is_spread_across_tasks_above_broadcast_limit(
    spark, as_if_large, monkeypatch, tmp_path, common
):
    monkeypatch.setattr(page_archive, "_MAX_BROADCAST_DIGESTS", 5)
    pages = [
        (n, "u", generate_text(1 + n % 150, 50) if n < 200 else common)
        for n in range(1000)
    ]
    archive_pages(make_df(spark, PAGES, pages), tmp_path)
    first_ids = {html: page_id for page_id, _, html in reversed(pages)}
    assert collect_sorted_rows(
        read_archive_inventory(spark, tmp_path), "page_id", "payload_bytes", "refers_to"
    ) == [
        (n, len(html or ""), first_ids[html] if html and n > first_ids[html] else None)
        for n, _, html in pages
    ]
    record_counts = [
        gzip.decompress(file.read_bytes()).count(b"Page-ID")
        for file in tmp_path.iterdir()
    ]
    assert sum(record_counts) == len(pages) and max(record_counts) < 200


def test_empty_input_produces_empty_inventory(spark, tmp_path):
    archive_pages(make_df(spark, PAGES, []), tmp_path / "new")
    assert read_archive_inventory(spark, tmp_path / "new").isEmpty()


def test_reads_third_party_archives(spark, foreign):
    schema = "warc_type string, x_note string, http_status int, payload binary"
    records_df = read_warc(spark, foreign, schema)
    expected = [
        ("resource", None, None, b""),
        ("response", "two lines", 404, b"WARC/1.0\r\n\r\nbody"),
        ("warcinfo", None, None, b"bot!"),
    ]
    assert collect_sorted_rows(records_df) == [
        row for row in expected for _ in THIRD_PARTY_ARCHIVES
    ]
    assert records_df.rdd.getNumPartitions() > 1


@pytest.mark.parametrize(
    ("condition", "types"),
    [
        ("warc_type IN ('resource', 'warcinfo') AND content_length > 0", ["warcinfo"]),
        ("NOT startswith(warc_target_uri, 'https')", ["resource"]),
        ("warc_target_uri IS NULL OR http_status = 404", ["response", "warcinfo"]),
    ],
)
def test_filter_pushdown_preserves_semantics(spark, foreign, condition, types):
    filtered_df = read_warc(spark, foreign, where=condition)
    assert collect_sorted_rows(filtered_df, "warc_type") == [
        (name,) for name in types for _ in THIRD_PARTY_ARCHIVES
    ]


def test_downstream_filter_does_not_affect_source_dataframe(spark, foreign):
    records_df = read_warc(spark, foreign / "plain.warc")
    assert (
        records_df.filter("warc_type = 'response'").count(),
        records_df.count(),
    ) == (1, 3)


def test_filtered_out_payloads_are_not_decoded(spark, tmp_path):
    member = gzip_member(
        encode_record([("WARC-Type", "request")], generate_text(1, 20_000).encode())
    )
    # Corrupt the end of this member so that the read fails only if its payload is decoded.
    corrupted = member[:-5000] + b"\xff" * 5000
    (tmp_path / "a.warc.gz").write_bytes(
        corrupted + gzip_member(THIRD_PARTY_RECORDS[0])
    )
    filtered_df = read_warc(spark, tmp_path, where="warc_type = 'warcinfo'").select(
        "payload"
    )
    assert collect_sorted_rows(filtered_df) == [
        (b"bot!",)
    ] and "warcinfo" not in get_executed_plan(filtered_df)
    with pytest.raises(PySparkException, match="Damaged archive .*a.warc.gz"):
        read_warc(spark, tmp_path).collect()


def test_task_retry_does_not_write_duplicates(spark, tmp_path):
    def fail_once(batches):
        yield from batches
        if not TaskContext.get().attemptNumber():
            raise OSError("lost")

    ids_df = spark.range(30_000, numPartitions=1)
    records_df = ids_df.selectExpr("map('N', string(id)) AS headers", "X'' AS block")
    write_warc(
        records_df.mapInArrow(fail_once, records_df.schema),
        tmp_path,
        100_000,
        compress=False,
    )
    assert collect_sorted_rows(read_warc(spark, tmp_path, "n bigint")) == [
        (n,) for n in range(30_000)
    ]


@given(
    st.lists(st.tuples(st.booleans(), st.binary(max_size=3000)), max_size=5),
    st.booleans(),
)
def test_arbitrary_blocks_round_trip(records, compress):
    encoded = [
        encode_record([("Wanted", str(needs_block))], block)
        for needs_block, block in records
    ]
    archive = io.BytesIO(b"".join(map(gzip_member, encoded) if compress else encoded))
    decoded = read_records(archive, lambda headers: headers["wanted"] == "True")
    assert [block for _, block in decoded] == [
        block if needs_block else None for needs_block, block in records
    ]


@pytest.mark.parametrize("needs_block", [True, False])
@pytest.mark.parametrize("pack", [bytes, gzip_member])
def test_truncated_archive_raises(pack, needs_block):
    archive = io.BytesIO(
        pack(encode_record([], generate_text(1, 5000).encode()))[:-100]
    )
    with pytest.raises(ValueError, match="ends within a record"):
        list(read_records(archive, lambda _: needs_block))


def read_blocks_by_section(archive, split_offsets):
    ranges = pairwise(sorted({0, *split_offsets, len(archive)}))
    splits = (
        io.BufferedReader(ArchiveSplit(io.BytesIO(archive), *bounds))
        for bounds in ranges
    )
    return [
        [block for _, block in read_records(split, lambda _: True)] for split in splits
    ]


def make_random_blocks(n_blocks, max_bytes):
    rng = random.Random(n_blocks)
    return [rng.randbytes(rng.randrange(max_bytes)) for _ in range(n_blocks)]


@pytest.mark.parametrize("pack", [gzip.compress, gzip_member])
@pytest.mark.parametrize("shift", [-2, -1, 0, 1, 2])
def test_record_belongs_to_split_containing_its_start_offset(pack, shift):
    blocks = make_random_blocks(40, 9000)
    members = [pack(encode_record([], block)) for block in blocks]
    split_offsets = [end + shift for end in accumulate(map(len, members[:-1]))]
    one_per_split = [[block] for block in blocks]
    expected = [blocks[:2], *one_per_split[2:], []] if shift > 0 else one_per_split
    assert read_blocks_by_section(b"".join(members), split_offsets) == expected


@pytest.mark.parametrize("level", [0, 9])
@pytest.mark.parametrize("n_inner", [3, 400])
def test_archive_nested_in_payload_is_not_split(n_inner, level):
    inner = [
        gzip_member(encode_record([], block))
        for block in make_random_blocks(n_inner, 4000)
    ]
    blocks = [b"first", b"".join(inner), b"between", b"".join(inner)]
    archive = b"".join(
        gzip.compress(encode_record([], block), level) for block in blocks
    )
    assert level or inner[0] in archive
    splits = read_blocks_by_section(archive, range(0, len(archive), len(archive) // 50))
    assert sum(splits, []) == blocks and sum(map(bool, splits)) > 1


@pytest.mark.parametrize("member_bytes", [None, 1000, 1 << 30])
def test_archives_without_per_record_gzip_members_are_read_once(member_bytes):
    blocks = [
        gzip_member(encode_record([], block))
        for block in make_random_blocks(9, 200_000)
    ]
    archive = b"".join(encode_record([], block) for block in blocks)
    if member_bytes:
        archive = b"".join(
            gzip.compress(bytes(chunk)) for chunk in batched(archive, member_bytes)
        )
    assert (
        sum(read_blocks_by_section(archive, range(0, len(archive), 30_000)), [])
        == blocks
    )


def test_corruption_at_split_boundary_raises():
    members = [
        gzip_member(encode_record([], block)) for block in make_random_blocks(3, 500)
    ]
    # Deliberately corrupt the checksum of the second member.
    members[1] = members[1][:-8] + bytes(8)
    with pytest.raises(zlib.error):
        read_blocks_by_section(b"".join(members), [len(members[0])])


def test_large_archive_is_split_across_partitions(spark, configure, tmp_path):
    ids_df = spark.range(20_000, numPartitions=1)
    write_warc(
        ids_df.selectExpr("map('N', string(id)) AS headers", "X'' AS block"), tmp_path
    )
    (archive,) = tmp_path.iterdir()
    (tmp_path / "empty.warc.gz").touch()
    configure({"spark.sql.files.maxPartitionBytes": archive.stat().st_size // 10})
    records_df = read_warc(spark, tmp_path, "n bigint").selectExpr(
        "n", "spark_partition_id() AS task"
    )
    record_ids, partition_ids = zip(*collect_sorted_rows(records_df))
    assert (
        record_ids == tuple(range(20_000))
        and max(Counter(partition_ids).values()) < 2200
    )
