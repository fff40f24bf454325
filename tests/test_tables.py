"""Test versioned tables: atomic commits, resumable loads and idempotent reruns."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.operators import carts
from stockroom.operators.documents import feed_documents
from stockroom.operators.merge import upsert
from stockroom.period import PERIOD_END
from stockroom.plans.carts.adds import cart_add_and_save
from stockroom.plans.carts.stored import cart_lines_in_order, compute_cart_totals
from stockroom.plans.catalog.listing import catalog_refresh
from stockroom.plans.collection import weekly
from stockroom.plans.collection.loads import (
    collection_json_export,
    upsert_newer_documents,
    upsert_newer_only,
    validated_collection_load,
)
from stockroom.plans.ingest.feeds import inventory_ingest_upsert, inventory_quarantine
from stockroom.plans.ingest.run import (
    read_with_last_load_action,
    collection_table,
    load_documents,
    build_merge_rows,
)
from stockroom.plans.quality.feed import quarantine_replay
from stockroom.sinks.table import VersionedTable
from stockroom.sources.tables import read_table, table_path
from stockroom.sql import get_job_sql
from tests.support import assert_tables_equal, physical_plan, query, rows_of, make_df

SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    return VersionedTable(spark, f"{tmp_path}/table", "key", SCHEMA, max_changes=2)


def test_upsert_replaces_whole_rows_and_deletes_nothing(spark):
    stored_df = make_df(spark, SCHEMA, [("a", 1), ("b", 2)])
    incoming_df = make_df(spark, SCHEMA, [("b", None), ("c", 3)])
    merged_df = upsert(stored_df, incoming_df, "key")
    assert (
        rows_of(merged_df)
        == rows_of(upsert(merged_df, incoming_df, "key"))
        == [("a", 1), ("b", None), ("c", 3)]
    )
    assert rows_of(upsert(stored_df, incoming_df.limit(0), "key")) == rows_of(stored_df)


def test_changes_are_compacted_and_old_versions_stay_readable(spark, table):
    assert rows_of(table.read()) == []
    table.upsert(make_df(spark, SCHEMA, [("a", 1), ("a", 2), ("b", 1)]), progress=0)
    first_version_df = table.read()
    table.upsert(make_df(spark, SCHEMA, [("a", 3)]), progress=1)
    assert (
        rows_of(table.read()) == [("a", 3), ("b", 1)]
        and len(table.version().changes) == 2
    )
    assert rows_of(
        table.read_keys(make_df(spark, "key string", [("a",), ("a",), ("z",)]))
    ) == [("a", 3)]
    table.upsert(make_df(spark, SCHEMA, [("c", 4)]))
    assert rows_of(table.read()) == [("a", 3), ("b", 1), ("c", 4)]
    assert not table.version().changes and table.version().progress == 1
    assert (
        rows_of(first_version_df)
        == rows_of(table.read(table.version(1)))
        == [("a", 1), ("a", 2), ("b", 1)]
    )


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(make_df(spark, SCHEMA, [("a", 1), ("b", 2)]))
    failing_df = table.read().withColumn(
        "value", F.when(F.col("key") == "b", F.raise_error("stop")).otherwise(0)
    )
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df)
    assert rows_of(table.read()) == [("a", 1), ("b", 2)]
    table.replace(table.read().filter("key = 'a'"))
    assert rows_of(table.read()) == [("a", 1)]


def test_version_cannot_be_published_twice(spark, tmp_path):
    storage.publish_text(spark, f"{tmp_path}/entry.json", "first")
    with pytest.raises(FileExistsError):
        storage.publish_text(spark, f"{tmp_path}/entry.json", "second")
    assert storage.read_text(spark, f"{tmp_path}/entry.json") == "first"


def test_temp_folders_use_shared_root_and_staged_data_is_cleaned_up(spark, tmp_path):
    session = spark.newSession()
    assert storage.fresh_folder(session, "x").startswith(storage.shared_root(session))
    with storage.staged(session.range(3), session) as staged_df:
        staging_dir = staged_df.inputFiles()[0].rpartition("/")[0]
        assert staged_df.count() == 3
    assert not storage.exists(session, staging_dir)


def test_load_sequence_resumes_after_interruption_and_skips_completed_loads(
    spark, awkward_shop, tmp_path, monkeypatch
):
    original_publish = storage.publish_text

    def interrupt_at_load_three(session, path, text):
        if json.loads(text)["progress"] == 3:
            raise KeyboardInterrupt
        original_publish(session, path, text)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(storage, "publish_text", interrupt_at_load_three)
        weekly.inventory_load_sequence(spark, awkward_shop, str(tmp_path))
    collection = weekly.open_collection_table(spark, f"{tmp_path}/collection")
    assert (
        collection.version().progress
        == collection.read().agg(F.max("last_load")).first()[0]
        == 2
    )

    feed_df = read_table(spark, awkward_shop, "inventory_feed")
    assert weekly.apply_loads(collection, feed_df, PERIOD_END) == [3, 4, 5]
    final_version = collection.version()
    result_df = weekly.inventory_load_sequence(spark, awkward_shop, str(tmp_path))
    assert collection.version() == final_version
    assert_tables_equal(
        result_df, query(awkward_shop, get_job_sql(weekly.inventory_load_sequence))
    )


def test_rollback_matches_collection_built_without_the_load(
    spark, awkward_shop, tmp_path
):
    weekly.collection_rollback(spark, awkward_shop, str(tmp_path))
    expected_table = weekly.open_collection_table(spark, f"{tmp_path}/spared")
    expected_table.adopt(table_path(awkward_shop, "inventory_store"))
    weekly.apply_loads(
        expected_table,
        read_table(spark, awkward_shop, "inventory_feed").filter("load_no < 5"),
        PERIOD_END,
    )
    rolled_back_table = weekly.open_collection_table(spark, f"{tmp_path}/collection")
    assert rows_of(rolled_back_table.read()) == rows_of(expected_table.read())
    assert rolled_back_table.version().progress == 4


@pytest.mark.parametrize(
    "job",
    [
        inventory_ingest_upsert,
        upsert_newer_only,
        validated_collection_load,
        catalog_refresh,
        inventory_quarantine,
        collection_json_export,
        cart_add_and_save,
    ],
)
def test_job_is_idempotent(spark, awkward_shop, tmp_path, job):
    first_run, second_run = (
        rows_of(job(spark, awkward_shop, str(tmp_path)).drop("action", "old_price"))
        for _ in range(2)
    )
    assert first_run and first_run == second_run


def test_incoming_documents_are_either_loaded_or_quarantined(
    spark, awkward_shop, tmp_path
):
    loaded_df = validated_collection_load(spark, awkward_shop, str(tmp_path))
    rejected_df = spark.read.parquet(f"{tmp_path}/quarantine")
    incoming_df = read_table(spark, awkward_shop, "incoming_docs")
    assert rows_of(rejected_df.select("doc_no", "doc")) == rows_of(
        incoming_df.join(rejected_df, "doc_no", "left_semi")
    )
    assert (
        rejected_df.filter("size(violations) = 0").isEmpty()
        and loaded_df.join(rejected_df, "doc_no").isEmpty()
    )


def test_unrecoverable_records_stay_in_quarantine_unchanged(
    spark, awkward_shop, tmp_path
):
    recovered_count = quarantine_replay(spark, awkward_shop, str(tmp_path)).count()
    remaining_df = spark.read.parquet(f"{tmp_path}/quarantine").withColumn(
        "reasons", F.array_join("reasons", ",")
    )
    rejected_df = inventory_quarantine(spark, awkward_shop)
    assert remaining_df.exceptAll(rejected_df).isEmpty()
    assert 0 < recovered_count <= rejected_df.count() - remaining_df.count()


def test_carts_are_saved_as_json_arrays_and_malformed_carts_are_quarantined(
    spark, awkward_shop, tmp_path
):
    cart_add_and_save(spark, awkward_shop, str(tmp_path))
    stored_df = read_table(spark, awkward_shop, "stored_carts")
    malformed_df = stored_df.join(
        compute_cart_totals(stored_df).filter("status = 'malformed'"),
        "cart_id",
        "left_semi",
    )
    cart_lines_in_order(spark, awkward_shop, f"{tmp_path}/listed")
    for folder in ("malformed_carts", "listed/malformed_carts"):
        assert rows_of(spark.read.parquet(f"{tmp_path}/{folder}")) == rows_of(
            malformed_df
        )
    saved_carts = {
        cart_id: json.loads(cart)
        for cart_id, cart in rows_of(spark.read.parquet(f"{tmp_path}/carts"))
    }
    assert saved_carts.keys() >= {
        row[0] for row in rows_of(stored_df.subtract(malformed_df))
    }
    assert not saved_carts.keys() & {row[0] for row in rows_of(malformed_df)}
    assert [] in saved_carts.values()
    assert {tuple(line) for lines in saved_carts.values() for line in lines} == {
        ("id", "name", "price")
    }


def test_paginated_cart_encoding_round_trips(spark):
    lines = [
        (1, n, f"P{n % 2}", 'Kid\'s "खेप" \\', Decimal(n) if n % 3 else None)
        for n in range(1, 8)
    ]
    lines_df = make_df(
        spark,
        "cart_id bigint, line_no int, product_id string, name string, price decimal(18,2)",
        lines,
    )
    encoded_df = carts.encode_carts(
        make_df(spark, "cart_id bigint", [(1,), (2,)]),
        lines_df.repartition(3),
        page_lines=3,
    )
    assert [
        (cart_id, first_line, len(json.loads(text)))
        for cart_id, first_line, text in rows_of(encoded_df)
    ] == [
        (1, 1, 3),
        (1, 4, 3),
        (1, 7, 1),
        (2, 1, 0),
    ]
    assert rows_of(carts.decode_cart_lines(encoded_df)) == lines


def test_large_cart_is_encoded_as_single_row_by_default(spark):
    lines_df = spark.range(1, 50_002).selectExpr(
        "1L AS cart_id",
        "int(id) AS line_no",
        "string(id) AS product_id",
        "'Tee' AS name",
        "decimal(id) AS price",
    )
    encoded_df = carts.encode_carts(lines_df.select("cart_id").distinct(), lines_df)
    assert encoded_df.columns == ["cart_id", "cart"] and encoded_df.count() == 1
    assert (
        carts.decode_cart_lines(encoded_df).filter("line_no = product_id").count()
        == 50_001
    )


def test_cart_totals_count_duplicate_products(spark):
    cart = json.dumps(
        [
            {"id": 1, "name": "x", "price": price}
            for price in (2499, 1299, 1899, 2999, 2499)
        ]
    )
    # The truncated cart JSON is synthetic test data.
    stored_df = make_df(
        spark,
        "cart_id bigint, cart string",
        [(1, cart), (2, None), (3, "null"), (4, cart[:-1])],
    )
    assert rows_of(compute_cart_totals(stored_df)) == [
        (1, "ok", 5, 0, 11195),
        (2, "empty", 0, 0, 0),
        (3, "empty", 0, 0, 0),
        (4, "malformed", None, None, None),
    ]


def test_key_lookup_reads_only_matching_buckets(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), "key", SCHEMA, max_changes=1, bucket_bytes=1000
    )
    for step in range(3):
        table.upsert(
            spark.range(step * 500, 1500).selectExpr(
                "string(id) AS key", f"{step} AS value"
            )
        )
    version = table.version()
    assert version.buckets > 4 and table.read().count() == 1500
    keys_df = make_df(spark, "key string", [("700",), ("1200",)])
    matching_buckets = {
        f"_{row[0]:05d}."
        for row in keys_df.select(
            F.pmod(F.hash("key"), F.lit(version.buckets))
        ).collect()
    }
    # Corrupt the other buckets so the lookup fails if it reads any of them.
    part_files = (tmp_path / version.snapshot).glob("*.parquet")
    other_files = [
        part_file
        for part_file in part_files
        if not any(bucket in part_file.name for bucket in matching_buckets)
    ]
    for part_file in other_files:
        part_file.write_bytes(b"not Parquet")
    assert len(other_files) == version.buckets - len(matching_buckets)
    assert rows_of(table.read_keys(keys_df)) == [("1200", 2), ("700", 1)]


def test_writer_deletes_own_expired_snapshots_and_lists_those_from_earlier_runs(
    spark, tmp_path
):
    def open_table() -> VersionedTable:
        return VersionedTable(spark, str(tmp_path), "key", SCHEMA, kept_versions=2)

    open_table().replace(make_df(spark, SCHEMA, [("a", 0)]))
    table = open_table()
    for value in range(1, 5):
        table.replace(make_df(spark, SCHEMA, [("a", value)]))
    assert len(list((tmp_path / "data").iterdir())) == 3
    assert table.expired_folders() == [f"{tmp_path}/{table.version(1).snapshot}"]
    table.restore(table.version(4))
    assert rows_of(table.read()) == [("a", 3)]


def get_shuffled_subplans(df) -> str:
    """Return the physical plan subtrees rooted at Exchange nodes, as text."""

    def collect_exchanges(node) -> str:
        if "Exchange" in node.nodeName():
            return node.toString()
        return "".join(
            collect_exchanges(node.children().apply(i))
            for i in range(node.children().size())
        )

    return collect_exchanges(df._jdf.queryExecution().executedPlan().initialPlan())


def test_load_into_bucketed_collection_does_not_shuffle_stored_data(
    sliced_spark, shop, tmp_path
):
    feed_df = read_table(sliced_spark, shop, "inventory_feed")
    bucketed_table = collection_table(
        sliced_spark, f"{tmp_path}/it's large", bucket_bytes=12_000
    )
    small_table = collection_table(sliced_spark, f"{tmp_path}/small")
    loads = [
        feed_df.filter(condition)
        for condition in (
            "load_no < 9",
            "load_no = 9 AND hash(inventory_id) > 0",
            "load_no = 5",
        )
    ]
    first_df, second_df, late_df = (
        storage.materialize(feed_documents(df, PERIOD_END), "documents") for df in loads
    )
    for collection in (bucketed_table, small_table):
        collection.adopt(table_path(shop, "inventory_store"))
        load_documents(collection, first_df)
        # Buckets this small are mostly Parquet footer, so raise the target size to avoid rebucketing.
        collection.bucket_bytes *= 10
        load_documents(collection, second_df)
    version = bucketed_table.version()
    assert (
        version.buckets > 2
        and len(version.changes) == 2
        and small_table.version().buckets == 1
    )

    merge_df = build_merge_rows(bucketed_table, late_df)
    plan = physical_plan(merge_df)
    assert (
        plan.count("Bucketed: true")
        == plan.count("ReadSchema: struct<_id:string>")
        == 3
    )
    assert plan.count("Exchange") == 1 and "spark_catalog" not in get_shuffled_subplans(
        merge_df
    )
    # A full read shuffles the rows from the two loads, but not the snapshot.
    assert (
        get_shuffled_subplans(bucketed_table.read()).count(
            "ReadSchema: struct<_id:string,"
        )
        == 2
    )

    for collection in (bucketed_table, small_table):
        upsert_newer_documents(collection, late_df)
    assert rows_of(read_with_last_load_action(bucketed_table)) == rows_of(
        read_with_last_load_action(small_table)
    )
    assert (
        bucketed_table.version().snapshot == version.snapshot
        and not sliced_spark.catalog.listTables()
    )


def test_compaction_preserves_concurrent_upserts(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, str(tmp_path), "key", SCHEMA, max_changes=None)
    for step, key in enumerate("aba"):
        table.upsert(make_df(spark, SCHEMA, [(key, step)]), step)
    original_read = table.read

    def read_with_concurrent_upsert(version):
        table.upsert(make_df(spark, SCHEMA, [("b", 3)]), 3)
        return original_read(version)

    monkeypatch.setattr(table, "read", read_with_concurrent_upsert)
    table.compact()
    assert rows_of(original_read()) == [("a", 2), ("b", 3)]
    assert (len(table.version().changes), table.version().progress) == (1, 3)
