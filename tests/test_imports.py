"""Tests that CSV and Parquet directories are imported per file and that reimports leave no stale rows."""

import os
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockroom import cli, storage
from stockroom.plans.ingest.archive import (
    FileNameClashError,
    import_csv_archive,
    import_parquet_files,
)
from stockroom.schema import FEED_COLUMNS
from stockroom.sinks.imports import FileImports
from stockroom.sources import parquet_files
from tests.support import physical_plan, rows_of, parse_utc

HEADER = ",".join(FEED_COLUMNS) + "\n"
SOUND = "R1,P1,W1,1,1,1,1,2026-01-05,B1\n"
FAULTY = "R2,,W1,1,1,1,1,2026-01-05,B1\n"
VALID_ROW = dict(zip(FEED_COLUMNS, ("R1", "P1", "W1", 10, 1, 0, 5, "2026-01-05", "B1")))


def write_files(directory: Path, files: dict[str, str]) -> str:
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_text(content)
    return str(directory)


def write_parquet(
    path: Path, num_rows: int = 1, options: dict | None = None, **changes
) -> None:
    """Write `num_rows` valid rows, using `changes` to override or add columns. A value of None drops the column."""
    columns = {name: [value] * num_rows for name, value in VALID_ROW.items()} | changes
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table({name: v for name, v in columns.items() if v is not None}),
        path,
        **options or {},
    )


def account(spark, output_dir: Path) -> list[tuple]:
    """Return each file's ledger status and row counts, asserting they match the reports and quarantine tables."""
    reports, quarantine, files = FileImports(spark, str(output_dir)).read()
    actual_counts = [
        dict(rows_of(df.groupBy("file").count())) for df in (reports, quarantine)
    ]
    ledger_rows = rows_of(
        files.select("file", "status", "accepted_rows", "rejected_rows")
    )
    assert [
        {row[0]: row[index] for row in ledger_rows if row[index]} for index in (2, 3)
    ] == actual_counts
    return ledger_rows


def test_reimporting_corrected_rejected_emptied_or_skipped_files_leaves_no_stale_rows(
    spark, tmp_path
):
    names = [
        "corrected.csv",
        "emptied.csv",
        "rejected.csv",
        "set aside+%20.csv",
        "sub/corrected.csv",
    ]
    archive = write_files(tmp_path / "a", dict.fromkeys(names, HEADER + SOUND + FAULTY))
    import_csv_archive(spark, archive, f"{tmp_path}/out")
    first_snapshot = FileImports(spark, f"{tmp_path}/out").read()
    assert "Join" not in physical_plan(first_snapshot.reports)

    updated_files = dict(
        zip(names, [HEADER + SOUND * 2, "", HEADER + FAULTY * 3, "aisle\nA1\n"])
    )
    assert (
        import_csv_archive(
            spark, write_files(tmp_path / "b", updated_files), f"{tmp_path}/out"
        ).count()
        == 3
    )
    assert account(spark, tmp_path / "out") == [
        ("corrected.csv", "imported", 2, 0),
        ("emptied.csv", "missing_columns", None, None),
        ("rejected.csv", "imported", 0, 3),
        ("set aside+%20.csv", "missing_columns", None, None),
        ("sub/corrected.csv", "imported", 1, 1),
    ]
    assert first_snapshot.reports.count() == first_snapshot.quarantine.count() == 5


def test_failed_import_leaves_tables_unchanged_and_expired_batches_are_listed(
    spark, tmp_path, monkeypatch
):
    def import_csv_rows(subdir: str, rows: str):
        return import_csv_archive(
            spark,
            write_files(tmp_path / subdir, {"1.csv": HEADER + rows}),
            f"{tmp_path}/out",
        )

    import_csv_rows("a", SOUND + FAULTY)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(storage, "publish_text")
        import_csv_rows("b", SOUND * 5)
    assert account(spark, tmp_path / "out") == [("1.csv", "imported", 1, 1)]
    assert rows_of(
        import_csv_rows("c", SOUND.replace("B1", '"B\n7"')).select("batch_number")
    ) == [("B\n7",)]
    assert len(FileImports(spark, f"{tmp_path}/out").expired_folders()) == 2
    with pytest.raises(storage.OverlapError):
        import_csv_archive(spark, str(tmp_path), f"{tmp_path}/out")


def test_imports_parquet_files_with_conflicting_schemas(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parquet_files, "GROUPS_PER_JOB", 3)
    monkeypatch.setattr(parquet_files, "FILES_PER_SCAN", 2)
    input_dir = tmp_path / "in"
    noon = parse_utc("2026-01-05T12:00:00.000001")
    write_parquet(input_dir / "plain [1].parquet", extra=pa.array([1], pa.time64("ns")))
    write_parquet(input_dir / "sub/plain.parquet", 2, product_id=["P1", " "])
    write_parquet(
        input_dir / "numbers",
        warehouse_id=[104],
        available_stock=[12.9],
        reserved_stock=[Decimal("2.50")],
    )
    write_parquet(
        input_dir / "renamed",
        product_id=None,
        PRODUCT_ID=["P2"],
        last_updated=[date(2026, 2, 1)],
    )
    write_parquet(
        input_dir / "legacy",
        options={"use_deprecated_int96_timestamps": True},
        last_updated=[noon],
    )
    unusual = {
        "inventory_id": pa.array(["R9"]).dictionary_encode(),
        "reserved_stock": pa.array([2**32 - 1], "uint32"),
    }
    write_parquet(
        input_dir / "unusual",
        batch_number=[None],
        available_stock=pa.array([200], "uint8"),
        **unusual,
    )

    reports = import_parquet_files(spark, str(input_dir), f"{tmp_path}/out")
    columns = [
        "file",
        "product_id",
        "warehouse_id",
        "available_stock",
        "reserved_stock",
        "updated_at",
        "schema_errors",
    ]
    midnight = parse_utc("2026-01-05")
    mismatch_template = "type_mismatch:%s:expected=string:actual=%s"
    renamed_errors = "missing_column:product_id," + mismatch_template % (
        "last_updated",
        "date",
    )
    assert rows_of(reports.select(columns)) == [
        (
            "legacy",
            "P1",
            "W1",
            10,
            1,
            noon,
            mismatch_template % ("last_updated", "timestamp"),
        ),
        (
            "numbers",
            "P1",
            "104",
            12,
            2,
            midnight,
            mismatch_template % ("warehouse_id", "bigint"),
        ),
        ("plain [1].parquet", "P1", "W1", 10, 1, midnight, ""),
        ("renamed", "P2", "W1", 10, 1, parse_utc("2026-02-01"), renamed_errors),
        ("sub/plain.parquet", "P1", "W1", 10, 1, midnight, ""),
        (
            "unusual",
            "P1",
            "W1",
            200,
            0,
            midnight,
            mismatch_template % ("batch_number", "void"),
        ),
    ]
    quarantine = FileImports(spark, f"{tmp_path}/out").read().quarantine
    assert rows_of(quarantine.select("file", "available_stock", "reasons")) == [
        ("sub/plain.parquet", "10", ["blank:product_id"])
    ]


def test_unreadable_parquet_files_are_skipped_and_their_previous_rows_removed(
    spark, tmp_path
):
    input_dir = tmp_path / "in"
    for name in ("cut", "empty", "nanoseconds", "short", "sound", "torn"):
        write_parquet(input_dir / name, 20, {"row_group_size": 10})
    assert import_parquet_files(spark, str(input_dir), f"{tmp_path}/out").count() == 120

    # Deliberately corrupt two files: truncate one's footer and overwrite a page in the other's second row group.
    (input_dir / "cut").write_bytes((input_dir / "cut").read_bytes()[:-12])
    with (input_dir / "torn").open("r+b") as corrupt_file:
        corrupt_file.seek(
            pq.read_metadata(input_dir / "torn").row_group(1).column(0).data_page_offset
        )
        corrupt_file.write(b"\xff" * 16)
    write_parquet(input_dir / "empty", 0)
    write_parquet(
        input_dir / "nanoseconds", last_updated=pa.array([0], pa.timestamp("ns"))
    )
    write_parquet(input_dir / "short", batch_number=None)
    assert import_parquet_files(spark, str(input_dir), f"{tmp_path}/out").count() == 20
    assert account(spark, tmp_path / "out") == [
        ("cut", "unreadable", None, None),
        ("empty", "imported", 0, 0),
        ("nanoseconds", "unreadable", None, None),
        ("short", "missing_columns", None, None),
        ("sound", "imported", 20, 0),
        ("torn", "unreadable", None, None),
    ]


def test_incremental_import_reads_only_new_and_changed_files(spark, tmp_path):
    files = {
        "same.csv": HEADER + SOUND,
        "grown [1]+%20.csv": HEADER + SOUND,
        "emptied.csv": HEADER,
        "empty.csv": "",
    }
    archive = write_files(tmp_path / "in", files)
    import_csv_archive(spark, archive, f"{tmp_path}/out")

    # Deliberately corrupt the file but preserve its size and mtime, so that rereading it would fail the test.
    skipped_path = tmp_path / "in/same.csv"
    original_stat = skipped_path.stat()
    skipped_path.write_text("x" * original_stat.st_size)
    os.utime(skipped_path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    updates = {
        "grown [1]+%20.csv": HEADER + SOUND + FAULTY,
        "emptied.csv": "",
        "a=1/new.csv": HEADER + SOUND * 2,
    }
    for changes in (updates, {}):
        import_csv_archive(
            spark,
            write_files(tmp_path / "in", changes),
            f"{tmp_path}/out",
            only_changed=True,
        )
    assert account(spark, tmp_path / "out") == [
        ("a=1/new.csv", "imported", 2, 0),
        ("emptied.csv", "missing_columns", None, None),
        ("empty.csv", "missing_columns", None, None),
        ("grown [1]+%20.csv", "imported", 1, 1),
        ("same.csv", "imported", 1, 0),
    ]
    assert len(list((tmp_path / "out/batches").iterdir())) == 2


def test_withdrawn_file_is_not_reimported_until_modified(spark, tmp_path):
    def import_changed_files() -> list[tuple]:
        return rows_of(
            import_parquet_files(
                spark, f"{tmp_path}/in", f"{tmp_path}/out", True
            ).select("file")
        )

    write_parquet(tmp_path / "in/kept")
    write_parquet(tmp_path / "in/wrong", 2, product_id=["P1", ""])
    assert import_changed_files() == [("kept",), ("wrong",)]
    assert (
        cli.main(
            ["withdraw-files", "wrong", "unknown", "--output-dir", f"{tmp_path}/out"]
        )
        == 0
    )
    assert import_changed_files() == [("kept",)]
    assert account(spark, tmp_path / "out") == [
        ("kept", "imported", 1, 0),
        ("wrong", "withdrawn", None, None),
    ]
    write_parquet(tmp_path / "in/wrong", 2)
    assert import_changed_files() == [("kept",), ("wrong",), ("wrong",)]


def test_compaction_rewrites_only_sparse_batches_and_preserves_data_even_on_failure(
    spark, tmp_path, monkeypatch
):
    first_batch = {"1.csv": HEADER + SOUND * 2 + FAULTY, "2.csv": HEADER + SOUND * 3}
    for subdir, files in (("a", first_batch), ("b", {"3.csv": HEADER + SOUND})):
        import_csv_archive(
            spark, write_files(tmp_path / subdir, files), f"{tmp_path}/out"
        )
    imports = FileImports(spark, f"{tmp_path}/out")
    assert imports.withdraw(F.col("accepted_rows") == 3) == 1
    before = imports.read()
    assert imports.compact(hidden_share=0.5) == 0
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(storage, "publish_text")
        imports.compact()
    assert imports.compact() == 3
    after = imports.read()
    assert list(map(rows_of, after)) == list(map(rows_of, before))
    assert "Join" in physical_plan(before.reports) and "Join" not in physical_plan(
        after.reports
    )
    assert len(imports.expired_folders()) == 2


def test_file_name_collision_in_ledger_raises_error(spark, tmp_path):
    archive = write_files(
        tmp_path / "in", dict.fromkeys(["north/1.csv", "south/1.csv"], HEADER + SOUND)
    )
    with pytest.raises(FileNameClashError, match="1.csv"):
        import_csv_archive(spark, f"{archive}/*/1.csv", f"{tmp_path}/out")


def test_reconciliation_flags_file_with_missing_rows(spark, tmp_path):
    files = {"1.csv": HEADER + SOUND + FAULTY, "2.csv": HEADER + SOUND * 2, "3.csv": ""}
    import_csv_archive(spark, write_files(tmp_path / "in", files), f"{tmp_path}/out")
    for part_file in tmp_path.glob("out/batches/*/table=quarantine/*.parquet"):
        part_file.unlink()
    assert rows_of(FileImports(spark, f"{tmp_path}/out").read().reconciled()) == [
        ("1.csv", "imported", 1, 0, parse_utc("2026-01-05"), False),
        ("2.csv", "imported", 2, 0, parse_utc("2026-01-05"), True),
        ("3.csv", "missing_columns", 0, 0, None, True),
    ]
