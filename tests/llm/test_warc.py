"""Tests for WARC writing, on-disk format and round trips. All pages are synthetic."""

import random
import tracemalloc
import zlib
from datetime import datetime
from hashlib import sha1

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from launchlens.llm import sql, warc
from launchlens.llm.warc import (
    archive_round_trip,
    read_archives,
    resolve_revisits,
    write_archives,
)
from launchlens.operators.scaling import BROADCAST_LIMIT_SETTING
from tests.llm.corpora import create_df, run_sql, with_conflicting_columns
from tests.support import (
    assert_tables_equal,
    collect_sorted_rows,
    temporary_session_setting,
)

CAPTURES_SCHEMA = "page_id long, url string, payload binary"
CAPTURE_TIME = datetime(2024, 1, 2, 12)
# A payload containing bytes that look like a WARC record boundary.
EDGE_CASE_PAYLOAD = b"\xff\x00\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n".ljust(
    1000, b"\n"
)


def iter_gzip_members(archive_dir):
    for path in archive_dir.rglob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            yield decompressor.decompress(remaining)
            assert decompressor.eof
            remaining = decompressor.unused_data


def build_warc_record(kind, block=b"", **fields):
    header_lines = "".join(
        f"{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    header = f"WARC/1.0\r\nWARC-Type: {kind}\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize(
    "broadcast_limit", ["0", "1000000"], ids=["shuffled", "broadcast"]
)
def test_payloads_are_deduplicated_on_write_and_restored_on_read(
    spark, tmp_path, broadcast_limit
):
    rows = [
        (1, "http://a/\r\nX: é", EDGE_CASE_PAYLOAD),
        (1, "http://b/", EDGE_CASE_PAYLOAD),
        (9, None, EDGE_CASE_PAYLOAD),
        (9, None, EDGE_CASE_PAYLOAD),
    ]
    rows += [
        (None, "http://c/", EDGE_CASE_PAYLOAD),
        (2, "", EDGE_CASE_PAYLOAD[:999]),
        (3, "http://d/", EDGE_CASE_PAYLOAD[:999]),
        (4, "http://e/", None),
    ]
    with temporary_session_setting(spark, BROADCAST_LIMIT_SETTING, broadcast_limit):
        write_archives(
            with_conflicting_columns(
                create_df(spark, rows, CAPTURES_SCHEMA), "original"
            ),
            str(tmp_path / "out"),
            CAPTURE_TIME,
        )

    records = list(iter_gzip_members(tmp_path / "out"))
    assert len(records) == len(rows) and all(
        record.startswith(b"WARC/1.1\r\n") for record in records
    )
    assert sum(EDGE_CASE_PAYLOAD in record for record in records) == 3
    resolved_df = resolve_revisits(
        with_conflicting_columns(
            read_archives(spark, str(tmp_path / "out")), "response", "refers_to"
        )
    )
    assert collect_sorted_rows(
        resolved_df, "page_id", "url", "record_type", "refers_to", "payload"
    ) == [
        (None, "http://c/", "response", None, EDGE_CASE_PAYLOAD),
        (1, "http://a/%0D%0AX:%20%C3%A9", "revisit", 9, EDGE_CASE_PAYLOAD),
        (1, "http://b/", "revisit", 9, EDGE_CASE_PAYLOAD),
        (2, None, "response", None, EDGE_CASE_PAYLOAD[:999]),
        (3, "http://d/", "response", None, EDGE_CASE_PAYLOAD[:999]),
        (4, "http://e/", "response", None, b""),
        (9, None, "response", None, EDGE_CASE_PAYLOAD),
        (9, None, "response", None, EDGE_CASE_PAYLOAD),
    ]


def test_all_part_files_are_renamed_to_warc_gz(spark, tmp_path):
    captures_df = create_df(
        spark, [(page_id, "http://a/", b"x") for page_id in range(70)], CAPTURES_SCHEMA
    )
    write_archives(captures_df, str(tmp_path / "out"), CAPTURE_TIME, file_bytes=1)
    assert [
        path.name.endswith(".warc.gz") for path in (tmp_path / "out").rglob("part-*")
    ] == [True] * 70


def test_files_roll_over_at_size_limit(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (page_id, "http://a/", rng.randbytes(rng.choice([10, 1000, 9000])))
        for page_id in range(200)
    ]
    write_archives(
        create_df(spark, rows, CAPTURES_SCHEMA).coalesce(1),
        str(tmp_path / "out"),
        CAPTURE_TIME,
        file_bytes=50_000,
    )
    sizes = sorted(
        path.stat().st_size for path in (tmp_path / "out").rglob("*.warc.gz")
    )
    assert len(sizes) > 10 and 40_000 < sizes[1] and sizes[-1] <= 50_000
    assert (
        collect_sorted_rows(
            read_archives(spark, str(tmp_path / "out")), "page_id", "url", "payload"
        )
        == rows
    )


def test_parser_memory_is_bounded_for_large_files():
    chunk = build_warc_record("resource", bytes(100_000)).removeprefix(b"WARC/")
    batches = (
        pa.record_batch({"archive": ["large"], "piece": [chunk if i else b""]})
        for i in range(25_001)
    )
    tracemalloc.start()
    record_count = sum(batch.num_rows for batch in warc.parse_archive_chunks(batches))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        record_count == 25_000
        and record_count * len(chunk) > 2**31
        and peak_bytes < 2**23
    )


def test_large_uncompressed_archive_is_not_split_at_nested_records(spark, tmp_path):
    nested_archive = build_warc_record("resource", EDGE_CASE_PAYLOAD) * 100
    (tmp_path / "nested.warc").write_bytes(
        build_warc_record("resource", nested_archive) * 60
    )
    assert (tmp_path / "nested.warc").stat().st_size > 90 * warc.READ_BUFFER_BYTES
    with temporary_session_setting(spark, "spark.sql.files.maxPartitionBytes", "300k"):
        assert (
            collect_sorted_rows(read_archives(spark, str(tmp_path)), "payload")
            == [(nested_archive,)] * 60
        )


def test_revisit_without_valid_reference_falls_back_to_digest(spark, tmp_path):
    digest_header = {"WARC_Payload_Digest": f"sha1:{sha1(b'hi').hexdigest()}"}
    responses = [
        build_warc_record(
            "response",
            b"hi",
            Page_ID=page_id,
            WARC_Record_ID=f"<urn:{page_id}>",
            **digest_header,
        )
        for page_id in (1, 2)
    ]
    revisits = [
        build_warc_record(
            "revisit", Page_ID=3, WARC_Refers_To="<urn:1>", **digest_header
        ),
        build_warc_record("revisit", Page_ID=4, **digest_header),
        build_warc_record(
            "revisit", Page_ID=5, WARC_Refers_To="<urn:lost>", **digest_header
        ),
        build_warc_record("revisit", Page_ID=6, WARC_Payload_Digest="sha256:other"),
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(responses))
    (tmp_path / "second.warc").write_bytes(b"".join(revisits))
    resolved_rows = collect_sorted_rows(
        resolve_revisits(read_archives(spark, str(tmp_path))),
        "page_id",
        "refers_to",
        "payload",
    )
    assert resolved_rows[2:] == [
        (3, 1, b"hi"),
        (4, 2, b"hi"),
        (5, 2, b"hi"),
        (6, None, None),
    ]


def test_round_trip_handles_large_and_heavily_duplicated_payloads(spark, tmp_path):
    pages = [
        (0, "http://a/", "é" * 9_000_000),
        *((page_id, "http://b/", "x" * 1000) for page_id in range(1, 2001)),
    ]
    create_df(spark, pages, "page_id long, url string, html string").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    round_trip_df = archive_round_trip(spark, str(tmp_path), str(tmp_path / "out"))
    assert collect_sorted_rows(
        round_trip_df.groupBy(
            "record_type", "payload_bytes", "payload_digest", "refers_to"
        ).count()
    ) == [
        ("response", 1000, sha1(b"x" * 1000).hexdigest(), None, 1),
        ("response", 18_000_000, sha1(pages[0][2].encode()).hexdigest(), None, 1),
        ("revisit", 1000, sha1(b"x" * 1000).hexdigest(), 2000, 1999),
    ]


def test_external_archive_allows_dangling_revisit_but_fails_if_truncated(
    spark, tmp_path
):
    archive = (
        b"WARC/1.0\r\nwarc-type: resource\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
        b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Refers-To: <urn:x>\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    )
    (tmp_path / "plain.warc").write_bytes(archive)
    resolved_df = resolve_revisits(read_archives(spark, str(tmp_path)))
    assert collect_sorted_rows(resolved_df, "record_type", "payload") == [
        ("resource", b"hi"),
        ("revisit", None),
    ]
    # Deliberately truncate the archive in the middle of a record.
    (tmp_path / "cut.warc").write_bytes(archive[: archive.index(b"hi") + 1])
    with pytest.raises(PythonException, match="ends inside a record"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(
        create_df(spark, [], CAPTURES_SCHEMA), str(tmp_path / "out"), CAPTURE_TIME
    )
    assert resolve_revisits(read_archives(spark, str(tmp_path / "out"))).collect() == []


def test_sample_round_trip_matches_reference_sql(spark, sample):
    assert_tables_equal(
        archive_round_trip(spark, sample).toArrow(), run_sql(sql.ARCHIVED_PAGES, sample)
    )
