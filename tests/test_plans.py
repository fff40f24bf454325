"""Tests for the physical plan properties that determine job performance at scale."""

import pytest
from pyspark.sql import functions as F

from stockroom.operators.cleansing import valid_reports
from stockroom.operators.documents import feed_documents
from stockroom.operators.joins import lookup_join
from stockroom.period import PERIOD_END
from stockroom.plans.carts.stored import cart_lines_in_order
from stockroom.plans.quality.documents import validate_field_types
from stockroom.plans.stock.audits import stale_inventory
from stockroom.session import configure
from stockroom.sources.tables import read_table, table_path
from tests.support import physical_plan


def test_feed_documents_uses_single_shuffle_with_map_side_deduplication(spark, shop):
    plan = physical_plan(
        feed_documents(read_table(spark, shop, "inventory_feed"), PERIOD_END)
    )
    _, map_side_plan = plan.split("Exchange")
    assert "partial_max" in map_side_plan
    assert "Python" not in plan and "load_no" not in plan


def test_cleansing_uses_whole_stage_codegen(spark, shop):
    plan = physical_plan(valid_reports(read_table(spark, shop, "inventory_feed")))
    assert all(
        "*(1)" in line for line in plan.splitlines() if line and "FileScan" not in line
    )


def test_timestamp_is_parsed_once_across_multiple_references(spark, shop):
    reports_df = valid_reports(read_table(spark, shop, "inventory_feed"))
    plan = physical_plan(
        reports_df.filter(F.col("updated_at").between("2026-01-01", PERIOD_END))
    )
    assert plan.count("as timestamp)") == 1


@pytest.mark.parametrize(
    "job, table",
    [(cart_lines_in_order, "stored_carts"), (validate_field_types, "incoming_docs")],
)
def test_json_is_parsed_once_and_shuffled_only_for_single_file_input(
    spark, shop, tmp_path, job, table
):
    spark.read.parquet(table_path(shop, table)).repartition(2).write.parquet(
        table_path(tmp_path, table)
    )
    for input_dir, expected_shuffles in ((tmp_path, 0), (shop, 1)):
        plan = physical_plan(job(spark, str(input_dir)))
        assert (
            plan.count("parseJson") == 1 and plan.count("Exchange") == expected_shuffles
        )


def test_report_prunes_unused_columns(spark, shop):
    plan = physical_plan(stale_inventory(spark, shop))
    assert "batch_number" not in plan and "reserved" not in plan


def test_lookup_join_against_own_aggregate_uses_aqe_skew_join(spark):
    session = configure(spark.newSession())
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "adaptive.advisoryPartitionSizeInBytes": "10k",
        "shuffle.partitions": "32",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    facts_df = session.range(0, 200_000, 1, 8).select(
        skewed_key.alias("key"), F.xxhash64("id").alias("payload")
    )
    joined_df = lookup_join(facts_df, facts_df.groupBy("key").count(), ["key"]).agg(
        F.max("payload"), F.max("count")
    )
    joined_df.collect()
    assert "skew=true" in physical_plan(joined_df)
