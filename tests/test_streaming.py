"""Test failure recovery and late-arriving data in streaming jobs."""

import json
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.functions.planning import TASK_ROWS_SETTING
from stockroom.jobs import discover_jobs
from stockroom.plans.ingest.feeds import inventory_quarantine
from stockroom.schema import FEED_COLUMNS
from stockroom.session import configure
from stockroom.sinks.table import AppendLog, VersionedTable
from stockroom.sql import get_job_sql
from stockroom.streaming.carts import AddActivity, CartTotals, CartSessions
from stockroom.streaming.inventory import (
    DeliveryIntake,
    FeedQuality,
    LiveCollection,
    ReorderAlerts,
)
from stockroom.streaming.replay import replay_loads, replay_table
from tests.support import (
    assert_tables_equal,
    make_feed_df,
    query,
    rows_of,
    make_df,
    parse_utc,
    max_stage_task_count,
)

STREAM_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}
ADDS_SCHEMA = "add_id bigint, cart_id bigint, product_id string, added_at timestamp"


@contextmanager
def unreadable(folder: Path):
    """Temporarily corrupt the folder's Parquet files so that any attempt to read them fails."""
    original_contents = {
        part_file: part_file.read_bytes() for part_file in folder.rglob("*.parquet")
    }
    assert original_contents
    for part_file in original_contents:
        part_file.write_bytes(b"not Parquet")
    yield
    for part_file, content in original_contents.items():
        part_file.write_bytes(content)


def read_latest_changes(table: VersionedTable):
    return table.spark.read.parquet(f"{table.path}/{table.version().changes[-1]}")


@pytest.fixture(scope="module")
def resumed(spark, awkward_shop, tmp_path_factory):
    """Return a future per job with its output folder and result after recovering from two injected failures.

    The first occurs just before batch 0 is published, when the job's other tables already contain it.
    The second occurs just after batch 1 is published, before Spark commits it to the checkpoint.
    """
    original_publish = storage.publish_text
    output_dirs = {name: str(tmp_path_factory.mktemp(name)) for name in STREAM_JOBS}
    pending_failures = {
        (folder, batch_id) for folder in output_dirs.values() for batch_id in (0, 1)
    }

    def publish_with_failures(session, path, text):
        batch_key = (
            next(folder for folder in output_dirs.values() if path.startswith(folder)),
            json.loads(text)["progress"],
        )
        if batch_key[1] != 0 or batch_key not in pending_failures:
            original_publish(session, path, text)
        if batch_key in pending_failures:
            pending_failures.remove(batch_key)
            raise InterruptedError("stopped by the test")

    def run_with_restarts(name):
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                STREAM_JOBS[name](spark, awkward_shop, output_dirs[name])
        return (
            output_dirs[name],
            STREAM_JOBS[name](spark, awkward_shop, output_dirs[name]).toArrow(),
        )

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(storage, "publish_text", publish_with_failures)
        futures = {name: pool.submit(run_with_restarts, name) for name in STREAM_JOBS}
        pool.shutdown()
    return futures


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_interrupted_job_resumes_without_data_loss_or_duplicates(
    resumed, awkward_shop, name
):
    _, result = resumed[name].result()
    assert_tables_equal(result, query(awkward_shop, get_job_sql(STREAM_JOBS[name])))


def test_interrupted_jobs_log_each_row_exactly_once(spark, resumed, awkward_shop):
    rejected_df = inventory_quarantine(spark, awkward_shop).drop("load_no")
    quality_job = FeedQuality(spark, resumed["stream_feed_quality"].result()[0])
    for job in (
        quality_job,
        LiveCollection(spark, resumed["stream_inventory_upsert"].result()[0]),
    ):
        assert_tables_equal(
            job.quarantine.read().withColumn("reasons", F.array_join("reasons", ",")),
            rejected_df,
        )
    assert (
        quality_job.accepted.read().count()
        == quality_job.counters.read().agg(F.sum("accepted_rows")).first()[0]
    )

    intake_job = DeliveryIntake(spark, resumed["stream_delivery_intake"].result()[0])
    summaries_df = discover_jobs()["delivery_run_summaries"](spark, awkward_shop)
    rejected_files_df = summaries_df.filter("status <> 'ok'").select(
        "file_id", "status"
    )
    assert_tables_equal(
        intake_job.set_aside.read().select("file_id", "status"), rejected_files_df
    )
    assert (
        intake_job.quarantine.read().count()
        == summaries_df.agg(F.sum("invalid_records")).first()[0]
    )


def test_late_add_merges_sessions_and_duplicate_add_is_ignored(spark, tmp_path):
    job = CartSessions(spark, f"{tmp_path}/job")

    def process_adds(*adds: tuple[int, str]) -> list[tuple]:
        rows = [
            (add_id, 1, f"P{add_id % 2}", parse_utc(f"2026-01-05T{time}"))
            for add_id, time in adds
        ]
        make_df(spark, ADDS_SCHEMA, rows).write.mode("append").parquet(
            f"{tmp_path}/adds"
        )
        job.catch_up(spark.readStream.schema(ADDS_SCHEMA).parquet(f"{tmp_path}/adds"))
        return [
            (f"{start:%H:%M}", f"{end:%H:%M}", *counts)
            for _, start, end, *counts in rows_of(job.visits.read())
        ]

    initial_sessions = [
        ("08:00", "08:00", 1, 1),
        ("10:00", "10:00", 1, 1),
        ("11:00", "11:00", 1, 1),
    ]
    assert process_adds((1, "08:00"), (2, "10:00"), (3, "11:00")) == initial_sessions
    assert process_adds((4, "10:30"), (2, "10:00")) == [
        initial_sessions[0],
        ("10:00", "11:00", 3, 2),
    ]


def test_cart_totals_use_state_and_write_only_changed_carts(
    spark, tmp_path, monkeypatch
):
    products_df = make_df(
        spark,
        "_id string, price decimal(18,2)",
        [("P1", Decimal("2.50")), ("P2", None)],
    )

    def process_adds(*adds: tuple[int, int, str]) -> CartTotals:
        make_df(
            spark, ADDS_SCHEMA, [(*add, parse_utc("2026-01-05")) for add in adds]
        ).write.parquet(f"{tmp_path}/adds", "append")
        job = CartTotals(spark, f"{tmp_path}/job", products_df)
        job.catch_up(spark.readStream.schema(ADDS_SCHEMA).parquet(f"{tmp_path}/adds"))
        return job

    process_adds((1, 1, "P1"), (2, 1, "P2"), (3, 2, "P1"), (4, 3, "P2"))
    with unreadable(tmp_path / "job/totals"):
        job = process_adds((5, 1, "P1"), (3, 2, "P1"), (6, 3, "unlisted"))
    assert rows_of(read_latest_changes(job.totals).drop("last_added_at")) == [(1, 3, 5)]

    monkeypatch.setattr("stockroom.streaming.job.MAX_CHANGES", 2)
    job = process_adds((7, 2, "P1"))
    assert rows_of(job.totals.read().drop("last_added_at")) == [
        (1, 3, 5),
        (2, 2, 5),
        (3, 1, 0),
    ]
    assert not job.totals.version().changes


def test_live_collection_uses_state_and_late_report_only_increments_count(
    spark, tmp_path
):
    def process_reports(*reports: dict) -> LiveCollection:
        feed_df = make_feed_df(spark, *reports)
        feed_df.write.parquet(f"{tmp_path}/feed", "append")
        job = LiveCollection(spark, f"{tmp_path}/job")
        job.catch_up(
            spark.readStream.schema(feed_df.schema).parquet(f"{tmp_path}/feed")
        )
        return job

    process_reports(
        {}, {"inventory_id": "R2"}, {"inventory_id": "R3"}, {"last_updated": "soon"}
    )
    late_report = {"available_stock": "99", "last_updated": "2025"}
    tied_report = {"inventory_id": "R2", "available_stock": "11"}
    with unreadable(tmp_path / "job/collection"):
        job = process_reports(
            late_report, tied_report, {"inventory_id": "R3", "product_id": " "}
        )
    columns = ["_id", "stock.available", "reports"]
    assert rows_of(read_latest_changes(job.documents).select(columns)) == [
        ("R1", 10, 2),
        ("R2", 11, 2),
    ]
    assert rows_of(job.documents.read().select(columns)) == [
        ("R1", 10, 2),
        ("R2", 11, 2),
        ("R3", 10, 1),
    ]
    reasons_df = job.quarantine.read().select(F.explode("reasons"))
    assert rows_of(reasons_df) == [
        ("bad_timestamp:last_updated",),
        ("blank:product_id",),
    ]


def test_delivery_intake_uses_state_across_catch_up_and_processing_time_runs(
    spark, tmp_path
):
    schema = "file_id bigint, source_uri string, source_format string, body string"

    def deliver_file(file_id: int, **day_by_id: int):
        lines = [
            ",".join(FEED_COLUMNS),
            *(
                f"{key},P1,W1,{day},0,0,5,2026-01-{day},B1"
                for key, day in day_by_id.items()
            ),
        ]
        files_df = make_df(
            spark, schema, [(file_id, "stock.csv", "csv", "\n".join(lines))]
        )
        files_df.write.parquet(f"{tmp_path}/files", "append")
        return spark.readStream.schema(schema).parquet(f"{tmp_path}/files")

    DeliveryIntake(spark, f"{tmp_path}/job").catch_up(
        deliver_file(5, R1=20, R2=20, R3=20)
    )
    job = DeliveryIntake(spark, f"{tmp_path}/job")
    with unreadable(tmp_path / "job/collection"):
        for streaming_query in job.start(
            deliver_file(3, R1=10, R2=20), processingTime="100 milliseconds"
        ):
            for _ in range(2):
                streaming_query.processAllAvailable()
            streaming_query.stop()
    columns = ["_id", "stock.available", "file_id", "files"]
    changed_rows = [("R1", 20, 5, 2), ("R2", 20, 3, 2)]
    assert rows_of(read_latest_changes(job.documents).select(columns)) == changed_rows
    assert rows_of(job.documents.read().select(columns)) == [
        *changed_rows,
        ("R3", 20, 5, 1),
    ]


def test_raises_when_table_is_ahead_of_checkpoint(spark, tmp_path):
    job = CartTotals(
        spark, str(tmp_path), make_df(spark, "_id string, price decimal(18,2)", [])
    )
    job.process(job.totals.read(), 4)
    with pytest.raises(RuntimeError, match="ahead of its checkpoint"):
        job.process(job.totals.read(), 0)


def test_late_add_updates_only_its_four_windows(sliced_spark, tmp_path):
    products_df = make_df(
        sliced_spark,
        "_id string, price decimal(18,2)",
        [("P1", Decimal("2.50")), ("P2", None)],
    )

    def process_adds(*adds: tuple[int, str | None, str]) -> AddActivity:
        rows = [
            (add_id, 1, product_id, parse_utc(time))
            for add_id, product_id, time in adds
        ]
        make_df(sliced_spark, ADDS_SCHEMA, rows).write.parquet(
            f"{tmp_path}/adds", "append"
        )
        job = AddActivity(sliced_spark, f"{tmp_path}/job", products_df)
        job.catch_up(
            sliced_spark.readStream.schema(ADDS_SCHEMA).parquet(f"{tmp_path}/adds")
        )
        return job

    process_adds((1, "P1", "2026-01-05T10:00"), (2, "P2", "2026-03-01T10:00"))
    with unreadable(tmp_path / "job/windows"):
        job = process_adds((3, None, "2026-01-05T10:30"), (2, "P2", "2026-03-01T10:00"))
    updated_windows = [
        (f"{start:%H:%M}", *totals)
        for start, _, *totals in rows_of(read_latest_changes(job.windows))
    ]
    assert updated_windows == [
        ("09:45", 2, 1, 2.5),
        ("10:00", 2, 1, 2.5),
        ("10:15", 1, 1, 0),
        ("10:30", 1, 1, 0),
    ]
    assert job.windows.read().count() == 10


def test_log_consumer_reads_each_row_once_despite_writer_failures_and_retries(
    spark, tmp_path
):
    log = AppendLog(spark, f"{tmp_path}/log", "id bigint")
    seen_ids = []

    def consume_log() -> list[int]:
        writer = log.follow().writeStream.foreachBatch(
            lambda batch_df, _: seen_ids.extend(row.id for row in batch_df.collect())
        )
        writer.trigger(availableNow=True).start(
            checkpointLocation=f"{tmp_path}/checkpoint"
        ).awaitTermination()
        return sorted(seen_ids)

    assert consume_log() == []
    log.append(spark.range(2), 0)
    with pytest.raises(Exception, match="stopped by the test"):
        log.append(
            spark.range(2, 4).selectExpr(
                "if(id = 3, raise_error('stopped by the test'), id) AS id"
            ),
            1,
        )
    assert consume_log() == [0, 1]
    log.append(spark.range(2), 0)
    log.append(spark.range(2, 4), 1)
    assert consume_log() == [0, 1, 2, 3] and log.read().count() == 4
    assert sorted(path.name for path in (tmp_path / "log").iterdir()) == [
        "batch=0",
        "batch=1",
    ]


def test_resumed_replay_skips_already_landed_loads(spark, tmp_path):
    loads = [-2, -1, 3, 10]
    make_feed_df(spark, *({"load_no": load} for load in loads)).write.parquet(
        f"{tmp_path}/inventory_feed.parquet"
    )
    next(replay_loads(spark, str(tmp_path), loads, f"{tmp_path}/work", batches=2))
    assert (
        len(
            list(
                replay_loads(spark, str(tmp_path), loads, f"{tmp_path}/work", batches=4)
            )
        )
        == 2
    )
    landed_df = spark.read.parquet(f"{tmp_path}/work/landing", recursiveFileLookup=True)
    assert rows_of(landed_df.select("load_no")) == [(load,) for load in loads]


def test_alerts_scale_tasks_with_row_count_and_use_latest_report_per_load(
    spark, tmp_path
):
    session = configure(spark.newSession())
    session.conf.set(TASK_ROWS_SETTING, "2")
    rows = [
        {
            "load_no": load,
            "last_updated": f"2026-01-0{load}T10:{minute:02d}:00Z",
            "available_stock": "09"[(load + minute) % 2],
        }
        for load in (1, 2)
        for minute in range(40)
    ]
    batch_df = storage.materialize(make_feed_df(session, *rows).repartition(5), "batch")
    job = ReorderAlerts(session, str(tmp_path))
    assert max_stage_task_count(session, lambda: job.process(batch_df, 0)) >= 40
    assert rows_of(job.alerts.read().select("load_no", "event")) == [
        (1, "raised"),
        (2, "cleared"),
    ]
    assert rows_of(job.states.read().select("load_no", "updated_at")) == [
        (2, parse_utc("2026-01-02T10:39:00"))
    ]


def test_rejects_load_split_across_batches(spark, tmp_path):
    job = ReorderAlerts(spark, str(tmp_path))
    job.process(make_feed_df(spark, {"available_stock": "0"}), 0)
    with pytest.raises(Exception, match="arrived in parts"):
        job.process(make_feed_df(spark, {"last_updated": "2026-02-01"}), 1)
    assert rows_of(job.alerts.read().select("load_no", "event")) == [(1, "raised")]


def test_alerts_resume_when_feed_has_new_load(spark, tmp_path):
    low_stock = {"available_stock": "0"}
    restocked = {"last_updated": "2026-01-12", "load_no": 2}
    for week, rows in enumerate([[low_stock], [low_stock, restocked]]):
        make_feed_df(spark, *rows).write.parquet(
            f"{tmp_path}/{week}/inventory_feed.parquet"
        )
        alerts_df = STREAM_JOBS["stream_reorder_alerts"](
            spark, f"{tmp_path}/{week}", f"{tmp_path}/job"
        )
    assert rows_of(alerts_df.select("load_no", "event")) == [
        (1, "raised"),
        (2, "cleared"),
    ]


def test_multi_file_table_is_streamed_in_place(spark, tmp_path):
    spark.range(0, 60, 1, 6).write.parquet(f"{tmp_path}/numbers.parquet")
    batch_sizes = []
    writer = replay_table(
        spark, str(tmp_path), "numbers", f"{tmp_path}/work"
    ).writeStream
    writer = writer.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/checkpoint"
    ).awaitTermination()
    assert batch_sizes == [20, 20, 20] and not (tmp_path / "work").exists()


def test_replay_batch_size_is_limited_by_max_bytes(spark, tmp_path):
    spark.range(0, 60, 1, 6).write.parquet(f"{tmp_path}/numbers.parquet")
    max_file_bytes = max(
        path.stat().st_size for path in tmp_path.glob("numbers.parquet/*.parquet")
    )
    batch_sizes = []
    writer = replay_table(
        spark, str(tmp_path), "numbers", f"{tmp_path}/work", max_bytes=max_file_bytes
    ).writeStream
    writer = writer.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/checkpoint"
    ).awaitTermination()
    assert batch_sizes == [10] * 6


def test_feed_partitioned_by_load_is_streamed_in_place_and_resumed(
    spark, awkward_shop, tmp_path
):
    feed_df = spark.read.parquet(f"{awkward_shop}/inventory_feed.parquet")
    for load_filter in ("load_no < 4", "load_no >= 4"):
        feed_df.filter(load_filter).write.mode("append").partitionBy("load_no").parquet(
            f"{tmp_path}/inventory_feed.parquet"
        )
        alerts_df = STREAM_JOBS["stream_reorder_alerts"](
            spark, str(tmp_path), f"{tmp_path}/job"
        )
    assert_tables_equal(
        alerts_df,
        query(awkward_shop, get_job_sql(STREAM_JOBS["stream_reorder_alerts"])),
    )
    assert not (tmp_path / "job/landing").exists()
