"""Test that load counts come from the store's replies, using a folder-backed fake store with simulated replies."""

import json
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.operators.documents import feed_documents
from stockroom.period import PERIOD_END, TRAINING_CUT_OFF
from stockroom.plans.collection import loads
from stockroom.plans.collection.migration import SUMMARY_FILE, migrate_collection
from stockroom.plans.ingest.run import ingest
from stockroom.sinks.document_store import open_store, upsert_documents
from stockroom.sinks.store_replies import Reply, StoreWriteError
from stockroom.sources.addresses import Source
from tests.support import make_feed_df, rows_of


@pytest.fixture
def store(tmp_path):
    """Return a fake store that rejects warehouse W9 and raises ConnectionError the first time it receives R5."""
    store_dir = tmp_path / "store"
    store_dir.mkdir()

    def bulk_upsert(documents: list[dict]) -> Reply:
        if (
            any(document["_id"] == "R5" for document in documents)
            and not (store_dir / "was-down").exists()
        ):
            (store_dir / "was-down").touch()
            raise ConnectionError("store is down")
        outcomes, written_count = [], 0
        for document in documents:
            path = store_dir / document["_id"]
            upsert_outcome = "matched" if path.exists() else "inserted"
            outcomes.append(
                "refused" if document["warehouse_id"] == "W9" else upsert_outcome
            )
            if outcomes[-1] != "refused":
                written_count += not path.exists() or path.read_text() != repr(document)
                path.write_text(repr(document))
        reasons = [
            (
                [("warehouse_id", "enum"), ("batch", "required")]
                if o == "refused"
                else None
            )
            for o in outcomes
        ]
        return Reply(outcomes, reasons, written_count)

    class FolderStore:
        @contextmanager
        def connect(self):
            yield bulk_upsert

    return FolderStore()


def records(spark, *ids: str):
    return make_feed_df(
        spark,
        *(
            {"inventory_id": key, "warehouse_id": "W9" if key == "bad" else "W1"}
            for key in ids
        ),
    )


def test_bulk_result_maps_each_request_to_outcome_and_reasons():
    sizes_error = {
        "operatorName": "items",
        "itemIndex": 2,
        "details": [{"operatorName": "enum"}],
    }
    stock_errors = [
        {"operatorName": "required", "missingProperties": ["reserved", "damaged"]},
        {
            "operatorName": "properties",
            "propertiesNotSatisfied": [
                {"propertyName": "sizes", "details": [sizes_error]}
            ],
        },
    ]
    failed_rules = [
        {
            "operatorName": "properties",
            "propertiesNotSatisfied": [
                {"propertyName": "stock", "details": stock_errors}
            ],
        }
    ]
    write_errors = [
        {"index": 3, "code": 11000, "errmsg": "duplicate key"},
        {
            "index": 0,
            "code": 121,
            "errmsg": "failed",
            "errInfo": {"details": {"schemaRulesNotSatisfied": failed_rules}},
        },
    ]
    result = {
        "nUpserted": 1,
        "nModified": 1,
        "upserted": [{"index": 2}],
        "writeErrors": write_errors,
    }
    expected_reasons = [
        ("stock.damaged", "required"),
        ("stock.reserved", "required"),
        ("stock.sizes.2", "enum"),
    ]
    assert Reply.of_bulk_result(result, 4) == (
        ["refused", "matched", "inserted", "refused"],
        [expected_reasons, None, None, [("$", "duplicate key")]],
        2,
    )


@pytest.mark.parametrize("kind", ["writeErrors", "writeConcernErrors"])
def test_server_error_raises_instead_of_rejecting_document(kind):
    with pytest.raises(StoreWriteError, match="10107"):
        Reply.of_bulk_result(
            {"nUpserted": 0, "nModified": 0, kind: [{"index": 0, "code": 10107}]}, 1
        )


@pytest.fixture
def retried(spark, tmp_path, monkeypatch):
    """Share saved replies between loads so a second load simulates a task retry, as local sessions don't retry."""
    replies_dir = f"{tmp_path}/replies"
    fresh_folder = storage.fresh_folder
    monkeypatch.setattr(
        storage,
        "fresh_folder",
        lambda _, purpose: (
            replies_dir if purpose == "replies" else fresh_folder(spark, purpose)
        ),
    )


def test_retried_task_reuses_saved_replies(spark, store, retried):
    sorted_df = (
        feed_documents(records(spark, "R1", "R2", "R3", "R4", "R5", "bad"), PERIOD_END)
        .coalesce(1)
        .sort("_id")
    )
    documents = storage.materialize(sorted_df, "documents")
    with pytest.raises(Exception, match="store is down"):
        upsert_documents(documents, store, 2)
    assert (
        upsert_documents(documents, store, 2).receipt
        == (6, 1, 5, 5)
        == upsert_documents(documents, store, 2).receipt
    )


def test_large_file_is_split_across_tasks_in_id_order(spark, tmp_path):
    template_df = storage.materialize(
        feed_documents(records(spark, "R1"), PERIOD_END), "document"
    ).drop("_id")
    large_df = (
        spark.range(0, 60_000, 1, 1)
        .select(F.col("id").cast("string").alias("_id"))
        .crossJoin(F.broadcast(template_df))
    )
    outbox = open_store(spark, str(tmp_path), "shop", "inventory")
    assert (
        upsert_documents(
            storage.materialize(large_df, "documents"), outbox
        ).receipt.sent
        == 60_000
    )
    ids_per_file = [
        [json.loads(line)["_id"] for line in path.read_text().splitlines()]
        for path in tmp_path.rglob("*.json")
    ]
    assert len(ids_per_file) == 3 and sum(sorted(ids_per_file), []) == sorted(
        map(str, range(60_000))
    )


def test_bulk_writes_with_identical_ids_get_separate_replies(spark, store):
    duplicates_df = (
        feed_documents(records(spark, "R1"), PERIOD_END)
        .crossJoin(spark.range(4))
        .coalesce(1)
    )
    assert upsert_documents(
        storage.materialize(duplicates_df, "documents"), store, 2
    ).receipt == (4, 0, 1, 1)


def test_retried_task_requeues_all_requests(spark, tmp_path, retried):
    documents = storage.materialize(
        feed_documents(records(spark, "R1", "R2"), PERIOD_END), "documents"
    )
    for attempt in ("lost", "second"):
        outbox = open_store(spark, f"{tmp_path}/{attempt}", "shop", "inventory")
        upsert_documents(documents, outbox)
    assert rows_of(outbox.received(spark)) == rows_of(documents)


def test_ingest_quarantines_rejected_documents_and_loads_the_rest(
    spark, store, tmp_path
):
    result = ingest(
        records(spark, "R1", "bad", "R2"),
        Source.resolve("feed.csv"),
        f"{tmp_path}/documents",
        store=store,
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/documents_refused")
    assert rows_of(rejected_df.drop("reasons")) == rows_of(
        result.documents.filter("_id = 'bad'")
    )
    assert rejected_df.first().reasons[0] == ("warehouse_id", "enum")
    counts = json.loads((tmp_path / "pipeline_summary.json").read_text())["store"]
    assert counts == {"sent": 3, "refused": 1, "inserted": 2, "written": 2}
    assert sorted(path.name for path in (tmp_path / "store").iterdir()) == ["R1", "R2"]


def test_migration_reports_both_phases_and_is_idempotent(spark, store, tmp_path):
    stored_df = feed_documents(records(spark, "old", "bad"), TRAINING_CUT_OFF)
    stored_df = stored_df.union(feed_documents(records(spark, "same"), PERIOD_END))
    feed_df = records(spark, "old", "same", "new", "bad").withColumn(
        "warehouse_id", F.lit("W1")
    )

    def run_migration() -> tuple:
        outcomes = rows_of(
            migrate_collection(stored_df, feed_df, store, f"{tmp_path}/out", PERIOD_END)
        )
        store_contents = {
            path.name: path.read_text() for path in (tmp_path / "store").iterdir()
        }
        return (
            outcomes,
            store_contents,
            rows_of(
                spark.read.parquet(f"{tmp_path}/out/quarantine").drop(
                    "phase", "reasons"
                )
            ),
        )

    outcomes, store_contents, quarantine = run_migration()
    assert outcomes == [
        (1, "bad", "refused", "batch,warehouse_id", 2),
        (1, "old", "inserted", None, 2),
        (1, "same", "inserted", None, 2),
        (2, "bad", "inserted", None, 3),
        (2, "new", "inserted", None, 3),
        (2, "old", "matched", None, 3),
        (2, "same", "matched", None, 3),
    ]
    assert json.loads(Path(tmp_path, "out", SUMMARY_FILE).read_text())["phases"] == [
        {"phase": 1, "sent": 3, "refused": 1, "inserted": 2, "written": 2},
        {"phase": 2, "sent": 4, "refused": 0, "inserted": 2, "written": 3},
    ]
    assert quarantine == rows_of(stored_df.filter("_id = 'bad'")) and run_migration()[
        1:
    ] == (store_contents, quarantine)


def test_load_reports_counts_from_target_store(spark, store, tmp_path, monkeypatch):
    upsert_documents(feed_documents(records(spark, "old"), TRAINING_CUT_OFF), store)
    records(spark, "old", "new", "bad").write.parquet(
        f"{tmp_path}/inventory_feed.parquet"
    )
    feed_documents(records(spark, "unrelated"), PERIOD_END).write.parquet(
        f"{tmp_path}/inventory_store.parquet"
    )
    monkeypatch.setattr(loads, "open_store", lambda *_: store)
    assert rows_of(
        loads.document_store_load(spark, str(tmp_path), f"{tmp_path}/out")
    ) == [(3, 1, 1, 1, 2, 0)]
    assert rows_of(spark.read.parquet(f"{tmp_path}/out/refused").select("_id")) == [
        ("bad",)
    ]
