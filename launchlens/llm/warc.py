"""Read and write deduplicated WARC 1.1 archives, in which duplicate payloads are stored as revisit records.

Only headers are shuffled to find duplicate payloads. The payloads themselves are shuffled, once and by id, only if
the list of revisits is too large to broadcast. I/O goes through Spark's built-in file sources, so archives can be on
any storage the session can access, and a failed task leaves no partial file. Both reads and writes are streamed, so
memory usage depends on the largest record rather than on the file size, which is unlimited.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, time
from itertools import batched, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    make_valid_utf8,
    max_by,
    sha1,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from launchlens.config import DEFAULT_SETTINGS
from launchlens.llm.texts import MAX_SLICE_BYTES, MAX_SLICE_ROWS, iter_text_slices
from launchlens.operators.key_filters import BloomFilter
from launchlens.operators.scaling import broadcast_if_small, salt_hot_keys
from launchlens.sources.workspace import (
    ScratchFolder,
    checkpoint,
    iter_names,
    locate,
    new_output_path,
)

RESPONSE = "response"
REVISIT = "revisit"
# The standard WARC profile for a revisit whose payload digest matches that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Extension header that stores the caller's id for a capture.
PAGE_ID_FIELD = "Page-ID"
# WARC requires a target URI, so this is written when the URL is missing.
PLACEHOLDER_URL = "about:invalid"
# A rename is a slow copy on object stores, so files are renamed in parallel.
RENAME_THREADS = 32
# File size recommended by the WARC standard.
TARGET_FILE_BYTES = 10**9
READ_BUFFER_BYTES = 1 << 16

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_BLANK_LINE = b"\r\n\r\n"
_URL_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="
# Every record starts with this prefix, so using it as the line separator yields chunks no longer than one record.
_VERSION_PREFIX = b"WARC/"
# Hadoop's passthrough codec makes uncompressed files unsplittable. Splitting is unsafe because a payload can look
# like the start of a record.
_UNSPLITTABLE_READ_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".warc",
    # The same option, as named in the shaded Hadoop client bundled with Spark.
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".warc",
}


def _format_target_uri(url: str | None) -> str:
    return quote(url, _URL_SAFE_CHARACTERS) if url else PLACEHOLDER_URL


def _make_record_id(
    page_id: int | None, url: str | None, digest: str, date: str
) -> str:
    """Return a deterministic record id, so a revisit can reference its response and retries are idempotent."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {_format_target_uri(url)} {digest} {date}').urn}>"


def _format_sha1_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def _serialise_record(capture: dict, date: str) -> bytes:
    """Serialise a capture as a WARC record. A revisit contains the HTTP headers but no payload."""
    digest = capture["payload_digest"]
    original = capture["original"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {capture['payload_bytes']}"
    block = http.encode() + _BLANK_LINE + (capture["payload"] or b"")
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _make_record_id(
            capture["page_id"], capture["url"], digest, date
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(capture["url"]),
        "WARC-Payload-Digest": _format_sha1_digest(bytes.fromhex(digest)),
        "WARC-Block-Digest": _format_sha1_digest(hashlib.sha1(block).digest()),
        PAGE_ID_FIELD: capture["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(
                original["page_id"], original["url"], digest, date
            ),
            "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _gzip_without_last_byte(record: bytes) -> bytes:
    """Compress a record as a separate gzip member and drop the trailing zero byte.

    Spark's text writer restores that byte when it appends the row separator. The last byte of a member is the most
    significant byte of the record length, so an empty member is appended to records of 16 MiB or more.
    """
    member = gzip.compress(record, compresslevel=3, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _rename_archive_files(spark: SparkSession, folder: str) -> None:
    """Change the extension of the text writer's output files from ``.txt`` to ``.warc.gz``."""

    def rename(path: str) -> None:
        file_system, source_path = locate(spark, path)
        if not file_system.rename(
            source_path, locate(spark, f"{path.removesuffix('.txt')}.warc.gz")[1]
        ):
            raise OSError(f"Cannot give {path} its final name")

    volumes = (
        f"{folder}/{name}"
        for name in iter_names(spark, folder)
        if name.startswith("volume=")
    )
    paths = (
        f"{volume}/{name}"
        for volume in volumes
        for name in iter_names(spark, volume)
        if name.endswith(".txt")
    )
    with ThreadPoolExecutor(RENAME_THREADS) as pool:
        for path_batch in batched(paths, 32 * RENAME_THREADS):
            list(pool.map(rename, path_batch))


def write_archives(
    captures: DataFrame,
    folder: str,
    captured_at: datetime,
    min_dedup_bytes: int = 1000,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``payload`` to ``.warc.gz`` files in a new folder.

    Payloads of at least ``min_dedup_bytes`` are deduplicated: the row with the largest id becomes the response and
    the others become revisits. Rows tied for that id, and rows with a null id, are all written as responses. A null
    payload is treated as empty. Invalid URL characters are percent-encoded, and a null or empty URL is read back as
    null. All headers are regenerated. A naive ``captured_at`` is interpreted as UTC.

    No file exceeds ``file_bytes`` unless it contains a single record. Each task writes its first file to the
    partition ``volume=0``, its second to ``volume=1``, and so on.
    """
    spark = captures.sparkSession
    date = (
        captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
    ).strftime("%Y-%m-%dT%H:%M:%SZ")

    def serialise_to_volumes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        volume, volume_bytes = 0, 0
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["payload"])
        ):
            members = [
                _gzip_without_last_byte(_serialise_record(capture, date))
                for capture in rows.to_pylist()
            ]
            volumes = []
            for size in (len(member) + 1 for member in members):
                if volume_bytes and volume_bytes + size > file_bytes:
                    volume, volume_bytes = volume + 1, 0
                volume_bytes += size
                volumes.append(volume)
            yield pa.record_batch(
                {"volume": volumes, "member": pa.array(members, pa.binary())}
            )

    payload = coalesce(col("payload").cast("binary"), lit(b""))
    rows = captures.select(
        col("page_id").cast("long"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        sha1(payload).alias("payload_digest"),
        F.length(payload).alias("payload_bytes"),
        payload.alias("payload"),
    )
    with ScratchFolder(spark, "warc") as scratch:
        is_dedup_candidate = col("page_id").isNotNull() & (
            col("payload_bytes") >= min_dedup_bytes
        )
        headers = scratch.save(rows.drop("payload").where(is_dedup_candidate))
        originals = (
            headers.groupBy("payload_digest")
            .agg(
                F.max(struct("page_id", "url")).alias("original"),
                count("*").alias("captures"),
            )
            .where(col("captures") > 1)
        )
        headers, originals = salt_hot_keys(headers, originals, ["payload_digest"])
        revisits = broadcast_if_small(
            headers.join(originals, ["payload_digest", "salt"])
            .where(col("page_id") != col("original.page_id"))
            .select("page_id", "payload_digest", "original")
            .distinct()
        )

    (
        rows.join(revisits, ["page_id", "payload_digest"], "left")
        .withColumn("payload", when(col("original").isNull(), col("payload")))
        .mapInArrow(serialise_to_volumes, "volume long, member binary")
        .select("volume", col("member").cast("string"))
        .write.partitionBy("volume")
        .text(folder, compression="none", lineSep="\0")
    )
    _rename_archive_files(spark, folder)


class _ChunkStream(io.RawIOBase):
    """Byte stream that reassembles a file from the chunks produced by splitting it on the version prefix."""

    def __init__(self, chunks: Iterator[bytes]):
        self._pieces = chunks
        self._rest = memoryview(next(chunks))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if not self._rest and (chunk := next(self._pieces, None)) is not None:
            self._rest = memoryview(_VERSION_PREFIX + chunk)
        data, self._rest = self._rest[: len(buffer)], self._rest[len(buffer) :]
        buffer[: len(data)] = data
        return len(data)


def _split_records(
    chunks: Iterator[bytes], archive: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields, keyed by lowercase name, and the content block of each record in a file."""
    stream = io.BufferedReader(_ChunkStream(chunks), READ_BUFFER_BYTES)
    while version := stream.readline():
        if version.isspace():
            continue
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        length = fields.get("content-length", "")
        if not version.startswith(_VERSION_PREFIX) or not length.isdecimal():
            raise ValueError(f"{archive} holds something that is not a WARC record")
        block = stream.read(int(length))
        if len(block) < int(length):
            raise ValueError(f"{archive} ends inside a record")
        yield fields, block


def _normalise_sha1_digest(digest: str | None) -> str | None:
    """Convert a base32 or hex SHA-1 field to unprefixed hex. Other digests are returned unchanged."""
    algorithm, _, value = (digest or "").partition(":")
    if algorithm.lower() != "sha1":
        return digest
    return (
        base64.b32decode(value, casefold=True).hex()
        if len(value) == 32
        else value.lower()
    )


def _parse_record(archive: str, fields: dict[str, str], block: bytes) -> dict:
    record_type = fields.get("warc-type")
    url = fields.get("warc-target-uri")
    page_id = fields.get(PAGE_ID_FIELD.lower())
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    return {
        "archive": archive,
        "record_type": record_type,
        "record_id": fields.get("warc-record-id"),
        "refers_to_record": fields.get("warc-refers-to"),
        "page_id": None if page_id is None else int(page_id),
        "url": None if url == PLACEHOLDER_URL else url,
        "date": fields.get("warc-date"),
        "payload_digest": _normalise_sha1_digest(fields.get("warc-payload-digest")),
        "payload": None if record_type == REVISIT else payload,
    }


def parse_archive_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Incrementally parse the consecutive ``piece`` rows of each ``archive`` into ``RECORD_SCHEMA`` rows."""
    chunks = (
        row
        for batch in batches
        for row in zip(batch["archive"].to_pylist(), batch["piece"])
    )
    records, buffered_bytes = [], 0
    for archive, archive_chunks in groupby(chunks, itemgetter(0)):
        for fields, block in _split_records(
            (chunk.as_py() for _, chunk in archive_chunks), archive
        ):
            records.append(_parse_record(archive, fields, block))
            buffered_bytes += len(block)
            if buffered_bytes >= MAX_SLICE_BYTES or len(records) >= MAX_SLICE_ROWS:
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a folder's ``.warc`` and ``.warc.gz`` files into one ``RECORD_SCHEMA`` row per record.

    Each file is streamed by a single task. A corrupt file raises an error. Revisits have a null payload.
    """
    lines = spark.read.options(**_UNSPLITTABLE_READ_OPTIONS).text(
        folder,
        lineSep=_VERSION_PREFIX.decode(),
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    chunks = lines.select(
        col("_metadata.file_path").alias("archive"),
        col("value").cast("binary").alias("piece"),
    )
    return chunks.mapInArrow(parse_archive_chunks, from_arrow_schema(RECORD_SCHEMA))


def _response_join_keys(record_id_col: str) -> tuple[Column, Column]:
    """Return the two join keys used to look up a response: by record id and by payload digest."""
    return concat(lit("id "), record_id_col), concat(lit("digest "), "payload_digest")


def resolve_revisits(
    records: DataFrame, carried: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``carried`` columns from its response, and set ``refers_to`` to the response's ``page_id``.

    Revisits are matched by the record id they reference. If that id is not found, they fall back to the response
    with the same payload digest and the largest ``page_id``. Unmatched revisits get nulls. Other records pass through
    with a null ``refers_to``. ``records`` is scanned several times, so materialise it first. Only referenced
    responses are shuffled, and hot keys are salted to avoid skew from very common payloads.
    """
    is_revisit = col("record_type").eqNullSafe(REVISIT)
    records = records.withColumn("refers_to", lit(None).cast("long"))
    candidates = records.where(col("record_type") == RESPONSE).select(
        explode(array_compact(array(*_response_join_keys("record_id")))).alias("link"),
        struct("page_id", "record_id").alias("precedence"),
        struct("page_id", *carried).alias("response"),
    )

    id_key, digest_key = _response_join_keys("refers_to_record")
    revisits = checkpoint(
        records.where(is_revisit).select(
            struct("*").alias("row"),
            "record_id",
            id_key.alias("link"),
            digest_key.alias("second_link"),
        )
    )
    found_ids = (
        BloomFilter(revisits, ["link"])
        .passing(candidates)
        .select("link", col("link").alias("found"))
        .distinct()
    )
    revisits, found_ids = salt_hot_keys(revisits, found_ids, ["link"])
    join_key = coalesce("found", "second_link").alias("link")
    revisits = checkpoint(
        revisits.join(found_ids, ["link", "salt"], "left").select(
            "row", "record_id", join_key
        )
    )

    referenced = BloomFilter(revisits, ["link"]).passing(candidates)
    responses = referenced.groupBy("link").agg(
        max_by("response", "precedence").alias("response")
    )
    revisits, responses = salt_hot_keys(revisits, responses, ["link"])
    resolved = col("row").withField("refers_to", col("response.page_id"))
    for name in carried:
        resolved = resolved.withField(name, col("response")[name])
    matched = revisits.join(responses, ["link", "salt"], "left").select(
        resolved.alias("row")
    )
    return records.where(~is_revisit).union(matched.select("row.*"))


def archive_round_trip(
    spark: SparkSession, folder: str, archive_folder: str | None = None
) -> DataFrame:
    """Archive the pages in ``folder``, read them back and return a summary row for each page.

    By default the archives are written to a new path in the shared folder.
    """
    pages = spark.read.parquet(f"{folder}/pages.parquet").select(
        "page_id", "url", col("html").alias("payload")
    )
    archive_folder = archive_folder or new_output_path(spark, "archives")
    write_archives(
        pages,
        archive_folder,
        captured_at=datetime.combine(DEFAULT_SETTINGS.run_date, time()),
    )

    index = read_archives(spark, archive_folder).select(
        "page_id",
        "record_type",
        "record_id",
        "refers_to_record",
        "payload_digest",
        F.length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("digest_as_read"),
    )
    resolved = resolve_revisits(
        checkpoint(index), carried=["payload_bytes", "digest_as_read"]
    )
    digest = col("digest_as_read").alias("payload_digest")
    return resolved.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )
