"""Tests that a run's outputs are published atomically, regardless of where it fails or crashes."""

import json
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from stockroom import cli, storage
from stockroom.period import PERIOD_END
from stockroom.plans.ingest.editions import compare_runs, list_published_runs, roll_back
from stockroom.plans.ingest.run import (
    QualityGate,
    QualityGateError,
    collection_table,
    ingest,
    get_published_outputs,
)
from stockroom.sinks.files import write_json_lines, write_table
from stockroom.sinks.publication import EditionNotFoundError, Publication
from stockroom.sources.addresses import Source
from tests.support import make_feed_df, rows_of

OUTPUT_NAMES = ("documents", "dropped", "added", "summary")
OLD_OUTPUTS = {"documents": "old", "dropped": "old", "summary": "old"}
NEW_OUTPUTS = {"documents": "new", "added": "new", "summary": "new"}
SOURCE = Source.resolve("feed.csv")


@contextmanager
def failing(step: int, dies: bool):
    """Inject a failure into storage operation `step`. If `dies`, simulate a crash by failing all later ones too."""
    call_counter = count()

    def inject_failure(operation):
        def wrapper(*args):
            call_index = next(call_counter)
            if call_index == step or dies and call_index > step:
                raise InterruptedError
            return operation(*args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("rename", "publish_text", "discard"):
            patch.setattr(storage, name, inject_failure(getattr(storage, name)))
        yield


def publish(publication: Publication, contents: dict[str, str]) -> None:
    with publication.replacing() as staging_paths:
        for name, text in contents.items():
            storage.write_text(publication.spark, staging_paths[name], text)


def current(publication: Publication) -> dict[str, str]:
    return {
        name: storage.read_text(publication.spark, path)
        for name, path in publication.current().items()
    }


def editions(publication: Publication) -> dict[int, dict[str, str]]:
    return {
        version.number: {
            name: storage.read_text(publication.spark, path)
            for name, path in version.paths.items()
        }
        for version in publication.editions()
    }


def plain(output_dir: Path) -> dict[str, str]:
    return {
        name: (output_dir / name).read_text()
        for name in OUTPUT_NAMES
        if (output_dir / name).exists()
    }


def read_visible_files(output_dir: Path) -> dict[Path, bytes]:
    files = filter(Path.is_file, output_dir.rglob("*"))
    return {
        path: path.read_bytes() for path in files if "_publications" not in path.parts
    }


@pytest.mark.parametrize("dies", [False, True])
@pytest.mark.parametrize("step", range(8))
def test_failure_at_any_commit_step_preserves_previous_outputs(
    spark, tmp_path, step, dies
):
    publication = Publication(spark, str(tmp_path), OUTPUT_NAMES)
    publish(publication, OLD_OUTPUTS)
    with failing(step, dies), pytest.raises(InterruptedError):
        publish(publication, NEW_OUTPUTS)
    assert (
        current(publication) == OLD_OUTPUTS and len(set(plain(tmp_path).values())) <= 1
    )
    assert (
        publication.recover() == (dies and step > 0) and plain(tmp_path) == OLD_OUTPUTS
    )
    publish(publication, NEW_OUTPUTS)
    assert current(publication) == plain(tmp_path) == NEW_OUTPUTS


@pytest.mark.parametrize("step", range(7))
def test_crashed_recovery_can_be_retried(spark, tmp_path, step):
    publication = Publication(spark, str(tmp_path), OUTPUT_NAMES)
    publish(publication, OLD_OUTPUTS)
    with failing(7, dies=True), pytest.raises(InterruptedError):
        publish(publication, NEW_OUTPUTS)
    with failing(step, dies=True), pytest.raises(InterruptedError):
        publication.recover()
    assert current(publication) == OLD_OUTPUTS and publication.retired_folders() == []
    assert publication.recover() and plain(tmp_path) == OLD_OUTPUTS


def test_replaced_outputs_are_archived_and_failed_first_run_leaves_no_outputs(
    spark, tmp_path
):
    output_dir = tmp_path / "week [1]"
    publication = Publication(spark, str(output_dir), OUTPUT_NAMES)
    with failing(2, dies=False), pytest.raises(InterruptedError):
        publish(publication, OLD_OUTPUTS)
    assert (
        current(publication) == plain(output_dir) == {}
        and publication.retired_folders() == []
    )
    publish(publication, OLD_OUTPUTS)
    publish(publication, NEW_OUTPUTS)
    assert [
        plain(Path(archive.removeprefix("file:")))
        for archive in publication.retired_folders()
    ] == [OLD_OUTPUTS]


def test_ingest_writes_each_output_once_and_preserves_outputs_on_write_failure(
    spark, tmp_path, monkeypatch
):
    output_json, written, failing_output = f"{tmp_path}/documents", [], None

    def spy_on(write):
        def wrapper(owner, path, *args):
            write(owner, path, *args)
            if "/drafts/" in path:
                written.append(path.rpartition("/")[2])
                if path.endswith(f"/{failing_output}"):
                    raise InterruptedError

        return wrapper

    for owner, name in (
        (DataFrameWriter, "parquet"),
        (DataFrameWriter, "json"),
        (storage, "write_text"),
    ):
        monkeypatch.setattr(owner, name, spy_on(getattr(owner, name)))
    monkeypatch.delattr(storage, "materialize")
    ingest(make_feed_df(spark, {}, {"product_id": ""}), SOURCE, output_json)
    assert sorted(written) == [
        "documents",
        "documents_quarantine",
        "pipeline_summary.json",
    ]
    files_before = read_visible_files(tmp_path)
    for failing_output in list(written):
        with pytest.raises(InterruptedError):
            ingest(make_feed_df(spark, {"inventory_id": "R2"}), SOURCE, output_json)
        assert read_visible_files(tmp_path) == files_before


def test_previous_run_is_readable_and_recoverable_after_ingest_crash(
    spark, tmp_path, capsys
):
    output_json = f"{tmp_path}/documents"
    ingest(
        make_feed_df(spark, {}, {"product_id": ""}),
        SOURCE,
        output_json,
        run_at=PERIOD_END,
    )
    files_before = read_visible_files(tmp_path)
    with failing(5, dies=True), pytest.raises(InterruptedError):
        ingest(make_feed_df(spark, {"inventory_id": "R2"}), SOURCE, output_json)
    previous_outputs = get_published_outputs(spark, output_json)
    assert rows_of(spark.read.json(previous_outputs.documents).select("_id")) == [
        ("R1",)
    ]
    assert (
        spark.read.parquet(previous_outputs.quarantine).count() == 1
        and previous_outputs.files is None
    )
    assert (
        json.loads(storage.read_text(spark, previous_outputs.summary))["input_records"]
        == 2
    )
    assert cli.main(["recover", f"--output-json={output_json}"]) == 0
    assert (
        read_visible_files(tmp_path) == files_before
        and "/drafts/" in capsys.readouterr().out
    )


@pytest.mark.parametrize("write", [write_table, write_json_lines])
def test_overwrite_preserves_data_on_task_failure_and_can_read_its_own_target(
    spark, tmp_path, write
):
    numbers_df = write(spark.range(3), f"{tmp_path}/numbers")
    with pytest.raises(Exception, match="stop"):
        write(
            numbers_df.select(
                F.when(F.col("id") == 2, F.raise_error("stop")).otherwise(0)
            ),
            f"{tmp_path}/numbers",
        )
    assert rows_of(write(numbers_df.filter("id > 0"), f"{tmp_path}/numbers")) == [
        (1,),
        (2,),
    ]


@pytest.mark.parametrize("dies", [False, True])
@pytest.mark.parametrize("step", range(8))
def test_failure_at_any_restore_step_preserves_both_versions(
    spark, tmp_path, step, dies
):
    publication = Publication(spark, str(tmp_path), OUTPUT_NAMES)
    publish(publication, OLD_OUTPUTS)
    publish(publication, NEW_OUTPUTS)
    with failing(step, dies), pytest.raises(InterruptedError):
        publication.restore()
    assert (
        current(publication) == NEW_OUTPUTS and len(set(plain(tmp_path).values())) <= 1
    )
    assert editions(publication) == {1: OLD_OUTPUTS, 2: NEW_OUTPUTS}
    assert (publication.retired_folders() == []) == (dies and step > 0)
    assert publication.restore() == 1 and plain(tmp_path) == OLD_OUTPUTS
    assert editions(publication) == {1: OLD_OUTPUTS, 2: NEW_OUTPUTS}


def test_versions_can_be_restored_in_any_order_unless_an_output_is_missing(
    spark, tmp_path
):
    publication = Publication(spark, str(tmp_path), OUTPUT_NAMES)
    preexisting = {"documents": "found"}
    assert publication.editions() == []
    (tmp_path / "documents").write_text("found")
    publish(publication, OLD_OUTPUTS)
    publish(publication, NEW_OUTPUTS)
    restored = [
        (publication.restore(version), plain(tmp_path))
        for version in (None, None, 2, 2, 0)
    ]
    assert restored == [
        (1, OLD_OUTPUTS),
        (0, preexisting),
        (2, NEW_OUTPUTS),
        (2, NEW_OUTPUTS),
        (0, preexisting),
    ]

    Path(publication.edition(1).paths["dropped"].removeprefix("file:")).unlink()
    for version in (None, 1, 3):
        with pytest.raises(EditionNotFoundError):
            publication.restore(version)
    publish(publication, OLD_OUTPUTS)
    assert editions(publication) == {0: preexisting, 2: NEW_OUTPUTS, 7: OLD_OUTPUTS}


def test_rollback_restores_identical_bytes_and_runs_can_be_compared(spark, tmp_path):
    output_json = f"{tmp_path}/documents"
    first_feed_df = make_feed_df(
        spark, {}, {"inventory_id": "R2"}, {"inventory_id": "R3"}, {"product_id": ""}
    )
    ingest(first_feed_df, SOURCE, output_json, run_at=PERIOD_END)
    files_before = read_visible_files(tmp_path)
    updated_row = {"inventory_id": "R2", "available_stock": "7", "batch_number": None}
    ingest(
        make_feed_df(spark, {}, updated_row, {"inventory_id": "R4"}),
        SOURCE,
        output_json,
    )
    assert (
        roll_back(spark, output_json) == 1
        and read_visible_files(tmp_path) == files_before
    )
    runs = [
        (run.number, run.is_current, run.summary["input_records"])
        for run in list_published_runs(spark, output_json)
    ]
    assert runs == [(1, True, 4), (2, False, 3)]
    assert rows_of(compare_runs(spark, output_json, 1, 2)) == [
        ("R2", "changed", ["stock.available", "batch_number"], -3),
        ("R3", "removed", [], -10),
        ("R4", "added", [], 10),
    ]


def test_quality_gate_failure_blocks_load_and_publish(spark, tmp_path):
    collection = collection_table(spark, f"{tmp_path}/collection")

    def run_ingest(num_valid: int, num_invalid: int) -> None:
        feed_df = make_feed_df(
            spark,
            *({"inventory_id": f"R{n}"} for n in range(num_valid)),
            *[{"product_id": ""}] * num_invalid,
        )
        ingest(
            feed_df,
            SOURCE,
            f"{tmp_path}/documents",
            collection=collection,
            gate=QualityGate(0.25, 0.5),
        )

    run_ingest(6, 2)
    files_before = read_visible_files(tmp_path)
    for num_valid, num_invalid, message in [
        (6, 3, "3 of its 9 rows"),
        (2, 0, "6 documents with 2"),
        (0, 1, "invalid and it"),
    ]:
        with pytest.raises(QualityGateError, match=message):
            run_ingest(num_valid, num_invalid)
        assert read_visible_files(tmp_path) == files_before
    run_ingest(3, 1)
    assert len(list_published_runs(spark, f"{tmp_path}/documents")) == 2


def test_cli_quality_gate_list_compare_and_rollback(spark, tmp_path, capsys):
    def run_cli(*args: str) -> int:
        return cli.main([*args, f"--output-json={tmp_path}/documents"])

    assert run_cli("ingest", "--synth-records=4") == 0
    assert (
        run_cli("ingest", "--synth-records=2", "--max-shrink=0.1")
        == run_cli("ingest", "--max-shrink=10")
        == 1
    )
    assert run_cli("roll-back") == 1
    assert (
        run_cli("ingest", "--synth-records=2")
        == run_cli("roll-back")
        == run_cli("list-runs")
        == 0
    )
    runs = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    assert [(*run[:2], run[3]) for run in runs] == [
        ("1", "current", "4"),
        ("2", "replaced", "2"),
    ]
    assert run_cli("compare-runs", "1", "2", f"--output-dir={tmp_path}") == 1
    assert run_cli("compare-runs", "1", "2", f"--output-dir={tmp_path}/changes") == 0
    assert (
        rows_of(spark.read.parquet(f"{tmp_path}/changes").select("change"))
        == [("removed",)] * 2
    )
