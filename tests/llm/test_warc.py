"""Tests for WARC records, WARC file I/O and the content-addressed archive. All pages and corrupt data are synthetic."""

import gzip
import random
import zlib
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from chainhouse.llm.archive import Archive
from chainhouse.llm.warc import (
    build_warc_records,
    read_warc_files,
    warc_field,
    write_warc_files,
)
from tests.llm.corpus import to_multiset, documents

PAGES_SCHEMA = "page_id long, url string, html string"
RECORDS_SCHEMA = "head binary, body binary"
NOW = datetime(2024, 5, 1, 12, tzinfo=UTC)
LARGE, SMALL = "é" * 50, "x" * 99
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"

# Pairs of (page, ID of the page its revisit record should refer to). None means a response record is expected.
CASES = [
    ((5, "http://a.test/5", LARGE), 2),
    ((2, "http://a.test/2", LARGE), None),
    ((2, "http://a.test/2", LARGE), None),
    ((None, "http://a.test/", LARGE), 2),
    ((None, "http://b.test/", "y" * 100), None),
    ((None, "http://b.test/", "y" * 100), None),
    ((6, "http://a.test/a b\r\nWARC-Type: forged", SMALL), None),
    ((7, None, SMALL), None),
    ((8, "", None), None),
    ((9, "http://a.test/ü", ""), None),
    ((10, "http://a.test/10", WARC_LIKE_PAYLOAD), None),
]


def create_records_df(spark, pages):
    return build_warc_records(documents(spark, pages, PAGES_SCHEMA), NOW)


def test_pages_round_trip_through_files_and_archive(spark, tmp_path):
    records_df = create_records_df(spark, [page for page, _ in CASES])
    write_warc_files(records_df, str(tmp_path / "crawl"), records_per_file=2)
    archive = Archive(spark, str(tmp_path / "archive"))
    archive.add(read_warc_files(spark, str(tmp_path / "crawl")))

    id_columns = (
        warc_field(name).cast("long") for name in ("Page-ID", "Refers-To-Page-ID")
    )
    actual = to_multiset(
        archive.records(),
        *id_columns,
        warc_field("WARC-Type"),
        F.col("payload").cast("string"),
    )
    assert actual == Counter(
        (page[0], refers_to, "revisit" if refers_to else "response", page[2] or "")
        for page, refers_to in CASES
    )
    assert to_multiset(archive.records(), "head", "body") == to_multiset(
        records_df, "head", "body"
    )
    payloads = {(page[2] or "").encode() for page, _ in CASES}
    assert to_multiset(archive.payloads(), "digest") == Counter(
        (sha256(payload).hexdigest(),) for payload in payloads
    )


def test_writes_one_standard_record_per_gzip_member(spark, tmp_path):
    records_df = create_records_df(
        spark, [(1, "http://a.test/", LARGE), (2, "http://b.test/", LARGE)]
    )
    write_warc_files(
        records_df.coalesce(1).sortWithinPartitions("head"), str(tmp_path / "crawl")
    )
    (file,) = (tmp_path / "crawl").glob("part*.warc.gz")
    decompressor = zlib.decompressobj(wbits=31)
    response = decompressor.decompress(file.read_bytes())
    revisit = gzip.decompress(decompressor.unused_data)

    def parse_headers(record):
        header, _, block = record.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (
            version == "WARC/1.1"
            and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
        return fields

    assert (
        response.endswith(b"\r\n\r\n" + LARGE.encode() + b"\r\n\r\n")
        and LARGE.encode() not in revisit
    )
    assert (
        parse_headers(revisit)["WARC-Refers-To"]
        == parse_headers(response)["WARC-Record-ID"]
        != parse_headers(revisit)["WARC-Record-ID"]
    )
    assert (
        parse_headers(revisit)["WARC-Payload-Digest"]
        == "sha256:" + sha256(LARGE.encode()).hexdigest()
    )
    assert parse_headers(response)["WARC-Date"] == "2024-05-01T12:00:00Z"


def test_handles_pages_larger_than_16_mb(spark, tmp_path):
    pages_df = spark.range(2, numPartitions=1).selectExpr(
        "id AS page_id", "'x' AS url", "repeat(id, 17000000) AS html"
    )
    write_warc_files(build_warc_records(pages_df, NOW), str(tmp_path / "crawl"))
    assert to_multiset(
        read_warc_files(spark, str(tmp_path / "crawl")), F.length("body")
    ) == {(17_000_000,): 2}


def resource(body):
    return (
        b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
        % (len(body), body)
    )


def test_reads_warc_like_payloads_from_split_and_compressed_files(
    spark, tmp_path, configure
):
    rng = random.Random(0)
    fragments = [
        b"WARC/",
        b"WARC",
        b"WWARC/WARC/",
        b"\r\n\r\n",
        resource(b"nested"),
        bytes(range(256)),
    ]
    bodies = [b"".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(500)]
    (tmp_path / "plain.warc").write_bytes(b"".join(map(resource, bodies)))
    (tmp_path / "other.warc").write_bytes(b"".join(map(resource, reversed(bodies))))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(gzip.compress(resource(body)) for body in bodies)
    )
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(b"".join(map(resource, bodies)))
    )
    configure("spark.sql.files.maxPartitionBytes", "9973")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    assert to_multiset(read_warc_files(spark, str(tmp_path)), "body") == Counter(
        (body,) for body in bodies * 4
    )


def test_rejects_truncated_gzip_file(spark, tmp_path):
    member = gzip.compress(resource(random.Random(0).randbytes(1_000)))
    (tmp_path / "cut.warc.gz").write_bytes(member + member[:500])
    with pytest.raises(Exception, match="cut.warc.gz"):
        read_warc_files(spark, str(tmp_path)).collect()


def test_archive_preserves_external_record_bytes_and_deduplicates_payloads(
    spark, tmp_path
):
    external_records = [
        b"WARC/1.0\r\nwarc-type:warcinfo\r\nX-Odd:  \xff\r\ncontent-length:  6\r\n\r\na\r\n\r\nb\r\n\r\n",
        b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Payload-Digest: sha1:ABC\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
    ]
    (tmp_path / "foreign.warc").write_bytes(b"".join(external_records))
    records_df = read_warc_files(spark, str(tmp_path))
    archive = Archive(spark, str(tmp_path / "archive"))
    archive.add(records_df)
    archive.add(records_df)
    reconstructed = Counter(
        bytes(row.head + row.body) + b"\r\n\r\n" for row in archive.records().collect()
    )
    assert (
        reconstructed == Counter(external_records * 2)
        and archive.payloads().count() == 1
    )


def test_rejects_digest_mismatch_corrupt_payload_and_truncated_file(spark, tmp_path):
    records_df = create_records_df(spark, [(1, "http://a.test/", LARGE)])
    archive = Archive(spark, str(tmp_path / "archive"))
    with pytest.raises(Exception, match="declared digest"):
        archive.add(records_df.withColumn("body", F.lit(b"forged")))
    assert archive.records().isEmpty()

    archive.add(records_df)
    corrupt_df = spark.createDataFrame(
        [(archive.payloads().first().digest, b"rot")], archive.payloads().schema
    )
    corrupt_df.write.parquet(str(tmp_path / "archive" / "payloads"), mode="overwrite")
    with pytest.raises(Exception, match="damaged payload"):
        archive.records().collect()

    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort")
    with pytest.raises(Exception, match="cut short"):
        read_warc_files(spark, str(tmp_path / "cut.warc")).collect()


def test_handles_empty_input_and_null_records(spark, tmp_path):
    write_warc_files(create_records_df(spark, []), str(tmp_path / "crawl"))
    archive = Archive(spark, str(tmp_path / "archive"))
    archive.add(read_warc_files(spark, str(tmp_path / "crawl")))
    assert archive.records().isEmpty()
    archive.add(documents(spark, [(None, None)], RECORDS_SCHEMA))
    assert to_multiset(archive.records(), "head", "body") == {(b"", b""): 1}
