"""End-to-end tests for the inventory ingest job: sources, outputs, run summary and CLI."""

import gzip
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stockroom import cli, storage
from stockroom.operators.cleansing import MissingColumnsError
from stockroom.period import PERIOD_END
from stockroom.plans.ingest.archive import import_csv_archive
from stockroom.plans.ingest.run import (
    read_with_last_load_action,
    collection_table,
    run_ingest,
)
from stockroom.schema import FEED_COLUMNS
from stockroom.sinks.imports import FileImports
from stockroom.sources.addresses import (
    Source,
    UnsupportedFormatError,
    UnsupportedSchemeError,
)
from stockroom.sources.deliveries import (
    check_file_schemas,
    parse_file_lines,
    parse_lines,
)
from stockroom.sources.feeds import SourceNotFoundError, read_file_lines
from tests.support import make_feed_df, physical_plan, rows_of, make_df

HEADER = ",".join(FEED_COLUMNS)
CSV = f"""{HEADER}
R1,P1,W1,10,1,0,5,2026-01-05T10:00:00Z,"B, 1"
 R1,P1,W1,12.7,-1,n/a,,2026-01-06T10:00:00+05:30,
R2,,W1,1,1,1,1,pending,B2
"""


def json_lines(directory: Path) -> list[dict]:
    return [
        json.loads(line)
        for part in directory.glob("part-*.json")
        for line in part.read_text().splitlines()
    ]


def read_summary(directory: Path) -> dict:
    return json.loads((directory / "pipeline_summary.json").read_text())


def test_ingest_writes_documents_quarantine_and_summary(spark, tmp_path):
    (tmp_path / "feed.csv").write_text(CSV)
    source = f"file://{tmp_path}/feed.csv"
    result = run_ingest(
        spark, f"{tmp_path}/out/documents", source, "CSV", run_at=PERIOD_END
    )
    assert json_lines(tmp_path / "out/documents") == [
        {
            "_id": "R1",
            "inventory_id": "R1",
            "product_id": "P1",
            "warehouse_id": "W1",
            "stock": {
                "available": 12,
                "reserved": 0,
                "damaged": 0,
                "reorder_level": 25,
            },
            "last_updated": "2026-01-06T04:30:00Z",
            "pipeline_loaded_at": "2026-03-30T00:00:00.000Z",
        }
    ]
    reasons = ["blank:product_id", "bad_timestamp:last_updated"]
    assert rows_of(result.quarantine.select("last_updated", "reasons")) == [
        ("pending", reasons)
    ]
    assert read_summary(tmp_path / "out") == {
        "source_uri": source,
        "source_format": "csv",
        "run_at": "2026-03-30T00:00:00+00:00",
        "schema_valid": True,
        "schema_errors": [],
        "input_records": 3,
        "invalid_records": 1,
        "valid_records": 1,
        "superseded_records": 1,
        "mongo_loaded": False,
    }


def test_all_formats_produce_identical_documents(spark, tmp_path):
    feed = make_feed_df(
        spark,
        {},
        {"inventory_id": "R2", "batch_number": 'say "hi", twice'},
        {"last_updated": None},
    )
    feed = feed.select(feed.columns[::-1])
    feed.write.csv(f"{tmp_path}/csv", header=True, escape='"')
    feed.write.json(f"{tmp_path}/json")
    feed.write.parquet(f"{tmp_path}/parquet")
    documents = [
        rows_of(
            run_ingest(
                spark, f"{tmp_path}/out", f"{tmp_path}/{fmt}", fmt, run_at=PERIOD_END
            ).documents
        )
        for fmt in ("csv", "json", "parquet")
    ]
    assert len(documents[0]) == 2 and documents[0] == documents[1] == documents[2]


def test_defaults_to_synthetic_feed_and_rerun_overwrites_output(spark, tmp_path):
    run_ingest(spark, f"{tmp_path}/documents", synthetic_records=3000)
    result = run_ingest(spark, f"{tmp_path}/documents", "", single_file=True)
    documents = json_lines(tmp_path / "documents")
    assert (
        len(documents) == 999
        and len({document["pipeline_loaded_at"] for document in documents}) == 1
    )
    assert len(list((tmp_path / "documents").glob("part-*"))) == 1
    assert result.quarantine.count() == 1
    summary = read_summary(tmp_path)
    assert summary["source_uri"] == "synthetic-generator"
    assert (summary["valid_records"], summary["invalid_records"]) == (999, 1)


def test_invalid_inputs_raise_specific_errors_and_leave_output_unchanged(
    spark, tmp_path
):
    output_dir = tmp_path / "documents"
    output_dir.mkdir()
    (output_dir / "feed.csv").write_text(CSV)
    (tmp_path / "short.csv").write_text("inventory_id\nR1\n")
    error_cases = [
        (UnsupportedSchemeError, "ftp://host/feed.csv", "csv"),
        (UnsupportedFormatError, f"{tmp_path}/short.csv", "xml"),
        (SourceNotFoundError, f"{tmp_path}/gone.csv", "csv"),
        (MissingColumnsError, f"{tmp_path}/short.csv", "csv"),
        (storage.OverlapError, f"{output_dir}/feed.csv", "csv"),
    ]
    for expected_error, source, source_format in error_cases:
        with pytest.raises(expected_error):
            run_ingest(spark, str(output_dir), source, source_format)
    with pytest.raises(storage.OverlapError):
        run_ingest(
            spark,
            str(output_dir),
            collection=collection_table(spark, f"{output_dir}/collection"),
        )
    assert sorted(path.name for path in tmp_path.rglob("*")) == [
        "documents",
        "feed.csv",
        "short.csv",
    ]


def test_reads_gzip_file_from_home_relative_path(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("HOME", str(tmp_path))
    (tmp_path / "réception.csv.gz").write_bytes(gzip.compress(CSV.encode()))
    assert (
        run_ingest(
            spark, f"{tmp_path}/documents", "~/réception.csv.gz"
        ).summary.input_records
        == 3
    )


def test_schema_mismatch_is_reported_without_failing_the_run(spark, tmp_path, caplog):
    record = dict(
        zip(FEED_COLUMNS, ("R1", "P1", 104, 1, 2.5, 3, 4, "2026-01-05", "B1"))
    )
    # The malformed last line is synthetic test data.
    (tmp_path / "feed.json").write_text(json.dumps(record) + "\nupload interrupted\n")
    result = run_ingest(spark, f"{tmp_path}/documents", f"{tmp_path}/feed.json", "json")
    schema_error = "type_mismatch:warehouse_id:expected=string:actual=bigint"
    assert (
        read_summary(tmp_path)["schema_errors"] == [schema_error]
        and schema_error in caplog.text
    )
    assert result.documents.first().warehouse_id == "104"
    assert rows_of(result.quarantine.select("_corrupt_record")) == [
        ("upload interrupted",)
    ]


def test_per_file_mode_parses_each_csv_with_its_own_header(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/plain.csv").write_text("\N{ZERO WIDTH NO-BREAK SPACE}" + CSV)
    reversed_header = ",".join(reversed(FEED_COLUMNS)).upper()
    (tmp_path / "in/reversed.csv").write_text(
        f"{reversed_header}\r\nB9,2026-01-01,4,3,2,1,W9,P9,R9\r\n"
    )
    (tmp_path / "in/short.csv").write_text("inventory_id\nR7\n")
    result = run_ingest(spark, f"{tmp_path}/documents", f"{tmp_path}/in", per_file=True)
    assert rows_of(result.documents.select("_id", "stock.available")) == [
        ("R1", 12),
        ("R9", 1),
    ]
    failed_checks = spark.read.parquet(f"{tmp_path}/documents_files").filter(
        "size(absent_columns) > 0"
    )
    assert [row.logged_uri.rpartition("/")[2] for row in failed_checks.collect()] == [
        "short.csv"
    ]
    with pytest.raises(Exception, match="(?i)header"):
        run_ingest(spark, f"{tmp_path}/documents", f"{tmp_path}/in/[pr]*.csv")


def test_source_redacts_credentials_in_repr_and_errors():
    # These are dummy credentials.
    assert "secret" not in repr(
        Source.resolve("https://reader:secret@host/feed.csv?token=secret")
    )
    with pytest.raises(UnsupportedSchemeError) as exc_info:
        Source.resolve("ftp://reader:secret@host/feed.csv")
    assert "secret" not in str(exc_info.value)


def test_cli_ingest_loads_collection_table_and_document_store(spark, tmp_path):
    options = {
        "synth-records": "20",
        "output-json": f"{tmp_path}/documents",
        "collection-table": f"{tmp_path}/collection",
        "mongo-uri": f"{tmp_path}/outbox",
        "log-file": f"{tmp_path}/logs/run.log",
    }
    assert (
        cli.main(["ingest", *(f"--{name}={value}" for name, value in options.items())])
        == 0
    )
    assert read_summary(tmp_path)["mongo_loaded"] is True
    assert collection_table(spark, f"{tmp_path}/collection").read().count() == 19
    assert spark.read.text(f"{tmp_path}/outbox/shop/inventory").count() == 19
    assert "valid_records=19" in (tmp_path / "logs/run.log").read_text()


def test_cli_runs_and_lists_jobs_and_reports_errors(spark, shop, tmp_path, capsys):
    assert (
        cli.main(
            ["run", "catalog_listing", f"--data-dir={shop}", f"--output-dir={tmp_path}"]
        )
        == 0
    )
    assert (
        spark.read.parquet(f"{tmp_path}/result").count()
        == spark.read.parquet(f"{tmp_path}/listing").count()
        > 0
    )
    assert cli.main(["list"]) == 0
    assert (
        cli.main(
            [
                "ingest",
                "--source-uri=ftp://host/a.csv",
                f"--output-json={tmp_path}/documents",
            ]
        )
        == 1
    )
    captured = capsys.readouterr()
    assert "reorder_alerts" in captured.out and "unknown scheme" in captured.err


@pytest.fixture
def small_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    return session


def test_large_csv_is_split_across_partitions_with_per_file_headers(
    small_splits, tmp_path
):
    rows = "".join(f"R{n},P1,W1,{n},1,0,5,2026-01-05,B1\r\n" for n in range(3000))
    (tmp_path / "large.csv").write_text(f"\n{HEADER}\r\n{rows}{HEADER}\n")
    (tmp_path / "other.csv").write_text(
        ",".join(reversed(FEED_COLUMNS)) + "\nB9,2026-01-01,4,3,2,1,W9,P9,other"
    )
    (tmp_path / "blank.csv").write_text(" \n")
    lines = parse_file_lines(
        read_file_lines(small_splits, Source.resolve(str(tmp_path))), "csv"
    )
    assert "Exchange hashpartitioning" not in physical_plan(lines)
    parsed_df = lines.filter("is_row").select(
        "inventory_id", "available_stock", F.spark_partition_id().alias("task")
    )
    actual = rows_of(parsed_df)
    expected = [(f"R{n}", str(n)) for n in range(3000)] + [
        ("other", "1"),
        ("inventory_id", "available_stock"),
    ]
    assert [row[:2] for row in actual] == sorted(expected)
    assert (
        len(
            {
                partition_id
                for inventory_id, _, partition_id in actual
                if inventory_id.startswith("R")
            }
        )
        >= 4
    )
    assert rows_of(check_file_schemas(lines).select(F.size("absent_columns"))) == [
        (0,),
        (0,),
        (9,),
    ]


def test_json_lines_files_are_parsed_with_per_file_schemas(small_splits, tmp_path):
    (tmp_path / "in").mkdir()
    records = (
        dict(zip(FEED_COLUMNS, (f"R{n}", "P1", "W1", n, 0, 0, 5, "2026-01-05", None)))
        for n in range(500)
    )
    # The malformed last line is synthetic test data.
    (tmp_path / "in/large.json").write_text(
        "".join(f"{json.dumps(record)}\n\n" for record in records) + "{cut"
    )
    (tmp_path / "in/short.json").write_text('{"inventory_id": "S1"}')
    summary = run_ingest(
        small_splits, f"{tmp_path}/documents", f"{tmp_path}/in", "json", per_file=True
    ).summary
    assert (summary.input_records, summary.invalid_records, summary.valid_records) == (
        501,
        1,
        500,
    )


def test_failed_run_preserves_previous_output(spark, tmp_path):
    class FailingStore:
        def connect(self):
            raise ConnectionError("store is down")

    (tmp_path / "a.csv").write_text(CSV)
    (tmp_path / "b.csv").write_text(
        ",".join(reversed(FEED_COLUMNS)) + "\nB9,2026-01-01,4,3,2,1,W9,P9,R9\n"
    )
    output_dir = tmp_path / "out"
    run_ingest(spark, f"{output_dir}/documents", f"{tmp_path}/a.csv")
    before = {
        path: path.read_bytes() for path in output_dir.rglob("*") if path.is_file()
    }
    with pytest.raises(Exception, match="(?i)header"):
        run_ingest(spark, f"{output_dir}/documents", f"{tmp_path}/*.csv")
    with pytest.raises(Exception, match="store is down"):
        run_ingest(
            spark, f"{output_dir}/documents", f"{tmp_path}/b.csv", store=FailingStore()
        )
    assert {
        path: path.read_bytes() for path in output_dir.rglob("*") if path.is_file()
    } == before


def test_upsert_writes_only_incoming_keys(spark, tmp_path):
    collection = collection_table(spark, f"{tmp_path}/collection")
    (tmp_path / "feed.csv").write_text(CSV)
    run_ingest(
        spark, f"{tmp_path}/documents", synthetic_records=20, collection=collection
    )
    run_ingest(
        spark, f"{tmp_path}/documents", f"{tmp_path}/feed.csv", collection=collection
    )
    assert (
        spark.read.parquet(
            f"{tmp_path}/collection/{collection.version().changes[-1]}"
        ).count()
        == 1
    )
    assert rows_of(
        read_with_last_load_action(collection).groupBy("action").count()
    ) == [("inserted", 1), ("kept", 19)]


def test_reimporting_archived_file_replaces_its_rows(spark, tmp_path):
    for subdir, name, content in [
        ("a", "1.csv", CSV),
        ("a", "week 2.csv", CSV),
        ("a", "3.csv", "aisle\nA1\n"),
    ]:
        (tmp_path / subdir).mkdir(exist_ok=True)
        (tmp_path / subdir / name).write_text(content)
    (tmp_path / "b").mkdir()
    (tmp_path / "b/1.csv").write_text(CSV.replace("R1", "R5"))
    import_csv_archive(spark, f"{tmp_path}/a", f"{tmp_path}/out")
    reports = import_csv_archive(spark, f"{tmp_path}/b", f"{tmp_path}/out")
    assert rows_of(reports.select("load_no", "inventory_id", "batch_number")) == [
        (1, "R5", None),
        (1, "R5", "B, 1"),
        (2, "R1", None),
        (2, "R1", "B, 1"),
    ]
    _, quarantine, files = FileImports(spark, f"{tmp_path}/out").read()
    assert rows_of(quarantine.select("file")) == [("1.csv",), ("week 2.csv",)]
    skipped_files = files.filter("size(absent_columns) > 0")
    assert rows_of(skipped_files.select("file")) == [("3.csv",)]


def test_cli_imports_archive_and_reports_missing_credentials(
    spark, tmp_path, monkeypatch, capsys
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/7.csv").write_text(CSV)
    assert (
        cli.main(
            [
                "import-archive",
                f"--archive-dir={tmp_path}/in",
                f"--output-dir={tmp_path}/out",
            ]
        )
        == 0
    )
    assert (
        FileImports(spark, f"{tmp_path}/out")
        .read()
        .reports.filter("file = '7.csv'")
        .count()
        == 2
    )
    spark.range(1).write.parquet(f"{tmp_path}/requests")
    for env_var in ("MONGO_URI", "AZURE_STORAGE_CONNECTION_STRING"):
        monkeypatch.delenv(env_var, raising=False)
    assert cli.main(["snapshot-catalog", f"--table={tmp_path}/catalog"]) == 1
    assert (
        cli.main(
            [
                "ingest-blobs",
                f"--requests={tmp_path}/requests",
                f"--output-json={tmp_path}/documents",
            ]
        )
        == 1
    )
    stderr = capsys.readouterr().err
    assert "MONGO_URI" in stderr and "AZURE_STORAGE_CONNECTION_STRING" in stderr


def test_parse_lines_handles_small_and_large_bodies_consistently(spark):
    row = "R1,P1,W1,10,1,0,5,2026-01-05T10:00:00Z,B1\n"
    bodies = [(count, "csv", f"{HEADER}\n{row * count}") for count in (0, 2, 30_000)]
    lines = parse_lines(
        make_df(spark, "file_id bigint, source_format string, body string", bodies)
    )
    counts = lines.groupBy("file_id").agg(
        F.count_if(F.col("is_row") & (F.col("batch_number") == "B1"))
    )
    assert rows_of(counts) == [(0, 0), (2, 2), (30_000, 30_000)]
