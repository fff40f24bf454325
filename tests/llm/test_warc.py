"""Tests that WARC archives round-trip and records nested in payloads are ignored. The pages are synthetic."""

import gzip
import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from stockroom.llm import queries
from stockroom.llm.warc import read_archives, write_archives
from stockroom.llm.warc_records import REVISIT_PROFILE, build_page_record
from stockroom.sql import get_job_sql
from tests.llm.support import generate_text, query_table
from tests.support import assert_tables_equal, rows_of, make_df

PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(page_id: int, payload: bytes) -> bytes:
    digest = hashlib.sha256(payload).hexdigest()
    return build_page_record(
        page_id, "https://example.org/", payload, digest, None, "2026-01-05T00:00:00Z"
    )


def stored_member(content: bytes) -> bytes:
    """Wrap content in an uncompressed gzip member, so nested members remain visible in the raw bytes."""
    return zlib.compress(content, 0, 31)


@pytest.mark.parametrize("compress", [True, False])
def test_edge_case_pages_round_trip(sliced_spark, tmp_path, compress):
    html_100_bytes = "é" * 50
    html_99_bytes = "x" * 99
    long_html = generate_text(0, 200_000)
    rows = [
        (None, None, html_100_bytes),
        (-1, "https://example.org/a b\r\nWARC-Type: forged", html_100_bytes),
        (-1, "", html_100_bytes),
        (2, "https://example.org/" + "q" * 70_000, html_100_bytes),
        (3, "u", html_99_bytes),
        (4, "u", html_99_bytes),
        (5, "u", None),
        (6, "u", ""),
        (7, "u", long_html),
        (8, "u", record(99, b"inner").decode()),
    ]
    pages_df = make_df(sliced_spark, PAGES_SCHEMA, rows).withColumn(
        "digest", F.lit("theirs")
    )
    files_df = write_archives(pages_df, str(tmp_path), compress=compress)
    assert files_df.agg(F.sum("records")).first()[0] == len(rows)
    records_df = read_archives(sliced_spark, str(tmp_path), split_bytes=50_000).cache()

    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        is_revisit = page_id in (None, 2)
        type_fields = (
            ("revisit", -1, None) if is_revisit else ("response", None, payload)
        )
        return page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_fields

    actual_df = records_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert rows_of(actual_df) == [
        build_expected_row(page_id, html) for page_id, _, html in rows
    ]
    assert rows_of(records_df.filter("page_id = -1").select("url")) == [
        ("about:blank",),
        ("https://example.org/a%20b%0D%0AWARC-Type:%20forged",),
    ]
    revisit, response = (
        records_df.filter(f"page_id = {page_id}").first().headers for page_id in (2, -1)
    )
    assert (
        revisit["warc-refers-to"] == response["warc-record-id"]
        and revisit["warc-profile"] == REVISIT_PROFILE
    )
    if compress:
        assert all(
            gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
            for path in tmp_path.glob("*.gz")
        )
    records_df.unpersist()


@pytest.mark.parametrize(
    "suffix, wrap", [(".warc", bytes), (".warc.gz", stored_member)]
)
@pytest.mark.parametrize("split_bytes", [97, 1500])
def test_archives_nested_in_payloads_are_not_parsed_as_records(
    spark, tmp_path, suffix, wrap, split_bytes
):
    nested = b"".join(
        wrap(record(100 + n, b"WARC/1.1\r\nContent-Length: 3\r\n\r\n"))
        for n in range(4)
    )
    # With its trailing CRLFs removed, the nested archive's last record ends at the same offset as the outer record.
    oversized_header = b"WARC/1.1\r\nContent-Length: 999999999999\r\n\r\n"
    payloads = [
        nested,
        b"",
        nested[:-4],
        nested + oversized_header,
        b"\x1f\x8b\x08",
    ] * 2
    (tmp_path / f"a{suffix}").write_bytes(
        b"".join(wrap(record(n, payload)) for n, payload in enumerate(payloads))
    )
    (tmp_path / f"empty{suffix}").write_bytes(b"")
    records_df = read_archives(spark, str(tmp_path), split_bytes)
    assert rows_of(records_df.select("page_id", "payload")) == list(enumerate(payloads))


@pytest.mark.parametrize(
    "damage", [lambda archive: archive[:-9], lambda archive: b"junk" + archive]
)
def test_corrupt_archive_raises_instead_of_dropping_records(spark, tmp_path, damage):
    # The archive is corrupted on purpose.
    (tmp_path / "a.warc").write_bytes(
        damage(b"".join(record(n, b"x" * 500) for n in range(3)))
    )
    with pytest.raises(Exception, match="no whole WARC record at offset"):
        read_archives(spark, str(tmp_path), 300).count()


def test_empty_input_writes_no_records_and_existing_output_raises(spark, tmp_path):
    assert write_archives(make_df(spark, PAGES_SCHEMA, []), str(tmp_path)).isEmpty()
    assert read_archives(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_archives(make_df(spark, PAGES_SCHEMA, []), str(tmp_path))


def test_archived_pages_job_matches_reference_sql(spark, shop, tmp_path):
    pages_df = spark.read.parquet(f"{shop}/pages.parquet")
    duplicates_df = pages_df.filter("page_id % 3 = 0").withColumn(
        "page_id", 100 - F.col("page_id") * 1000
    )
    pages_df.unionByName(duplicates_df).write.parquet(f"{tmp_path}/pages.parquet")
    expected = query_table(str(tmp_path), "pages", get_job_sql(queries.archived_pages))
    assert_tables_equal(queries.archived_pages(spark, str(tmp_path)), expected)
