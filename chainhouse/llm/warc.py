"""Build, write and read WARC 1.1 records as DataFrame rows.

A record has two binary columns. `head` holds the raw bytes before the payload, i.e. the WARC header and any HTTP
header. `body` holds the payload, which is empty in a revisit record.
"""

import gzip
import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainhouse.llm.batches import ARROW_BATCH_BYTES, limit_arrow_batches
from chainhouse.llm.columns import text_or_empty
from chainhouse.llm.tables import join_lookup_table
from chainhouse.sources.folders import Folder

RECORD_START = b"WARC/"
RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MIN_REVISIT_BYTES = 100
RECORDS_PER_FILE = 50_000

_CONTENT_LENGTH_PATTERN = re.compile(rb"(?im)^content-length:[ \t]*(\d+)")
_HTTP_CONTENT_TYPE_PATTERN = re.compile(rb"(?im)^content-type:[ \t]*application/http")


def build_warc_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Build one record per row of `page_id`, `url` and `html`, with the UTF-8 HTML as payload (empty if null).

    Payloads of 100 bytes or more are deduplicated: the page with the smallest id becomes a response record and the
    others become revisit records. Rows tied for that id, including duplicates, are all responses, and null ids sort
    last. Ids are stored in the Page-ID and Refers-To-Page-ID fields. A null URL becomes "about:blank", and line breaks
    and spaces in URLs are percent-encoded. Payloads are never truncated. Empty input returns no records. Other columns
    are ignored.
    """
    uri = F.coalesce("url", F.lit("about:blank"))
    for char in "\r\n ":
        uri = F.replace(uri, F.lit(char), F.lit(f"%{ord(char):02X}"))
    payload = text_or_empty("html").cast("binary")
    payloads = pages.select(
        "page_id",
        uri.alias("uri"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    originals = (
        payloads.where(F.length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(
            F.min(F.struct(F.isnull("page_id"), "page_id", "uri")).alias("first"),
            F.count("*").alias("count"),
        )
        .where((F.col("count") > 1) & F.isnotnull("first.page_id"))
        .select(
            "digest",
            F.col("first.page_id").alias("first_id"),
            F.col("first.uri").alias("first_uri"),
        )
    )
    is_revisit = F.isnotnull("first_id") & ~F.col("page_id").eqNullSafe(
        F.col("first_id")
    )
    date = F.lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.length("payload"),
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id("first_id", "first_uri", date),
        "WARC-Refers-To-Target-URI": F.col("first_uri"),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": F.col("first_id"),
    }
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id", "uri", date),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "Page-ID": F.col("page_id"),
        **{name: F.when(is_revisit, value) for name, value in revisit_fields.items()},
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_header) + F.length(body),
    }
    head = F.concat(_format_header("WARC/1.1", warc_fields), http_header).cast("binary")
    return join_lookup_table(payloads, originals, "digest", "left").select(
        head.alias("head"), body.alias("body")
    )


def warc_field(name: str) -> Column:
    """Extract a WARC header field from the `head` column, or return null if it is missing or empty."""
    header = F.substring_index(F.col("head").cast("string"), "\r\n\r\n", 1)
    return F.nullif(
        F.regexp_extract(header, rf"\n(?i:{re.escape(name)}):[ \t]*([^\r\n]*)", 1),
        F.lit(""),
    )


def write_warc_files(
    records: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write the records to a new directory as .warc.gz files, compressing each record as a separate gzip member.

    Spark's text writer is used so that any file system works and task retries leave no partial output. That writer
    appends a line separator to each row, so each member's trailing zero byte is stripped and used as the separator.
    """

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = map(
                _gzip_member, batch["head"].to_pylist(), batch["body"].to_pylist()
            )
            yield pa.record_batch(
                {"member": pa.array([member[:-1] for member in members], pa.binary())}
            )

    limit_arrow_batches(records.sparkSession)
    members = records.select("head", "body").mapInArrow(
        compress_batches, "member binary"
    )
    writer = members.select(F.col("member").cast("string")).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(path, compression="none", lineSep="\0")
    folder = Folder(records.sparkSession, path)
    for name in folder.names():
        if name.endswith(".txt"):
            folder.rename(name, name.removesuffix(".txt") + ".warc.gz")


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the .warc and .warc.gz files in a directory. Files are streamed, so they can be any size.

    Spark's text reader decompresses each file and splits it at every record start marker. The marker can also occur
    inside a payload, so the fragments are parsed in order using each record's declared length. A truncated or non-WARC
    file fails the read.
    """

    def read_fragments(pattern: str) -> DataFrame:
        return spark.read.text(
            path, lineSep=RECORD_START.decode(), pathGlobFilter=pattern
        ).select(
            F.xxhash64("_metadata.file_path").alias("file"),
            F.col("value").cast("binary").alias("piece"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("number"),
        )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["file"].to_pylist(), batch["piece"].to_pylist())
        )
        for _, file_rows in groupby(rows, key=itemgetter(0)):
            yield from _read_record_batches(
                _ReassembledStream(map(itemgetter(1), file_rows))
            )

    limit_arrow_batches(spark)
    # A compressed file is read sequentially by one task, but the splits of an uncompressed file must be re-sorted.
    uncompressed = (
        read_fragments("*.warc")
        .repartition("file")
        .sortWithinPartitions("file", "split", "number")
    )
    sources = (
        fragments.select("file", "piece")
        for fragments in (read_fragments("*.warc.gz"), uncompressed)
    )
    return DataFrame.union(
        *(
            fragments.mapInArrow(parse_batches, "head binary, body binary")
            for fragments in sources
        )
    )


class _ReassembledStream(io.RawIOBase):
    """Byte stream that reassembles a file from fragments split on `RECORD_START`."""

    def __init__(self, fragments: Iterator[bytes]):
        self._pieces = fragments
        self._current = io.BytesIO(next(fragments))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (
            not (n_bytes := self._current.readinto(buffer))
            and (fragment := next(self._pieces, None)) is not None
        ):
            self._current = io.BytesIO(RECORD_START + fragment)
        return n_bytes


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a CRLF-delimited header block, omitting fields with null values."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _record_id(page_id_col: str, uri_col: str, date: Column) -> Column:
    """Build a name-based UUID, so ids are stable across task retries and a revisit can derive its response's id."""
    name_hash = F.md5(
        F.concat_ws(" ", F.col(page_id_col).cast("string"), uri_col, date, "digest")
    )
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _gzip_member(head: bytes, body: bytes) -> bytes:
    member = gzip.compress(head + body + RECORD_END, compresslevel=1, mtime=0)
    # The last byte is the most significant byte of the uncompressed size. For records of 16 MiB or more it is nonzero,
    # so append an empty member to supply the trailing zero.
    return member if member[-1] == 0 else member + gzip.compress(b"", mtime=0)


def _read_record_batches(stream: io.RawIOBase) -> Iterator[pa.RecordBatch]:
    heads, bodies, batch_bytes = [], [], 0
    for head, body in _parse_records(io.BufferedReader(stream)):
        heads.append(head)
        bodies.append(body)
        batch_bytes += len(head) + len(body)
        if batch_bytes >= ARROW_BATCH_BYTES:
            yield pa.record_batch({"head": heads, "body": bodies})
            heads, bodies, batch_bytes = [], [], 0
    if heads:
        yield pa.record_batch({"head": heads, "body": bodies})


def _parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    while header := stream.readline():
        if not header.startswith(RECORD_START):
            raise ValueError(f"Expected a WARC record, found {header[:40]!r}")
        for line in stream:
            header += line
            if line == b"\r\n":
                break
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(
                f"A WARC record is cut short or has a wrong length: {header[:200]!r}"
            )
        http_end = (
            block.find(RECORD_END) if _HTTP_CONTENT_TYPE_PATTERN.search(header) else -1
        )
        payload_start = http_end + len(RECORD_END) if http_end >= 0 else 0
        yield header + block[:payload_start], block[payload_start:]
