"""Tests for validating and cleansing raw feed rows and converting them to documents."""

import json
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockroom.operators.cleansing import (
    MissingColumnsError,
    rejected_rows,
    find_schema_issues,
    valid_reports,
)
from stockroom.operators.documents import feed_documents, to_json_line
from stockroom.period import PERIOD_END
from stockroom.plans.quality.documents import audit_collection
from stockroom.schema import FEED_COLUMNS, QUANTITY_COLUMNS
from stockroom.sources.synthetic import generate_synthetic_feed
from tests import awkward
from tests.support import make_feed_df, rows_of

build_documents = partial(feed_documents, loaded_at=PERIOD_END)

raw_rows = st.lists(
    st.fixed_dictionaries(
        {
            "inventory_id": st.sampled_from(["R1", " R1", "R2", *awkward.BLANKS]),
            "available_stock": st.sampled_from(awkward.EDGE_CASE_QUANTITIES)
            | st.text("0123456789.+- e", max_size=12),
            "last_updated": st.sampled_from(awkward.EDGE_CASE_TIMESTAMPS),
            "batch_number": st.sampled_from(awkward.BATCHES),
        }
    ),
    max_size=25,
)


def test_schema_issues_follow_column_order_and_ignore_quantity_types_and_extra_columns(
    spark,
):
    feed_df = (
        make_feed_df(spark)
        .withColumnRenamed("product_id", "Product_Id")
        .drop("batch_number")
    )
    typed_df = feed_df.withColumns(
        {"last_updated": F.current_timestamp(), "available_stock": F.lit(1.5)}
    )
    assert find_schema_issues(make_feed_df(spark).schema) == []
    assert find_schema_issues(typed_df.schema) == [
        "missing_column:product_id",
        "type_mismatch:last_updated:expected=string:actual=timestamp",
        "missing_column:batch_number",
    ]


def test_resolves_columns_case_insensitively_and_reports_all_missing_columns(spark):
    feed_df = make_feed_df(spark, {}).withColumnRenamed("product_id", "Product_Id")
    assert valid_reports(feed_df).first().product_id == "P1"
    with pytest.raises(MissingColumnsError, match="warehouse_id, batch_number"):
        valid_reports(feed_df.drop("batch_number", "warehouse_id"))


def test_non_utc_session_raises(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    with pytest.raises(RuntimeError, match="UTC"):
        valid_reports(make_feed_df(session, {}))


def test_only_spaces_are_trimmed(spark):
    feed_df = make_feed_df(
        spark,
        {"inventory_id": " a "},
        {"inventory_id": "\ta"},
        {"inventory_id": "\xa0"},
    )
    assert rows_of(valid_reports(feed_df).select("inventory_id")) == [
        ("\ta",),
        ("a",),
        ("\xa0",),
    ]


def test_rejected_rows_keep_raw_values_and_all_reasons(spark):
    invalid_row = {
        "inventory_id": "  ",
        "last_updated": "bad-ts",
        "available_stock": "n/a",
    }
    rejected_df = rejected_rows(
        make_feed_df(spark, invalid_row, invalid_row, {"available_stock": "n/a"})
    )
    expected = (
        "  ",
        "bad-ts",
        "n/a",
        ["blank:inventory_id", "bad_timestamp:last_updated"],
    )
    assert rows_of(rejected_df.select(*invalid_row, "reasons")) == [expected, expected]


def test_rejected_newer_row_does_not_supersede_older_valid_row(spark):
    feed_df = make_feed_df(
        spark, {}, {"last_updated": "2026-02-01", "warehouse_id": ""}
    )
    assert build_documents(feed_df).first().last_updated == "2026-01-05T10:00:00Z"


def test_deduplication_uses_fractional_seconds_omitted_from_output(spark):
    feed_df = make_feed_df(
        spark, {"last_updated": "2026-01-05T10:00:00.001Z", "available_stock": "1"}, {}
    )
    document = build_documents(feed_df).first()
    assert (document.stock.available, document.last_updated) == (
        1,
        "2026-01-05T10:00:00Z",
    )


@pytest.mark.parametrize("partitions", [1, 3])
def test_ties_are_broken_by_greatest_values_regardless_of_partitioning(
    spark, partitions
):
    tied_rows = [
        {"batch_number": None},
        {"batch_number": ""},
        {"available_stock": "9", "batch_number": "Z"},
    ]
    assert (
        build_documents(make_feed_df(spark, *tied_rows).repartition(partitions))
        .first()
        .batch_number
        == ""
    )


def test_document_json_nests_stock_and_omits_nulls(spark):
    documents_df = build_documents(
        make_feed_df(spark, {"batch_number": None, "reorder_level": None})
    )
    assert json.loads(documents_df.select(to_json_line(documents_df)).first()[0]) == {
        "_id": "R1",
        "inventory_id": "R1",
        "product_id": "P1",
        "warehouse_id": "W1",
        "stock": {"available": 10, "reserved": 1, "damaged": 0, "reorder_level": 25},
        "last_updated": "2026-01-05T10:00:00Z",
        "pipeline_loaded_at": "2026-03-30T00:00:00.000Z",
    }


def test_synthetic_feed_contains_injected_defects(spark):
    rows_by_id = {row[0]: row for row in rows_of(generate_synthetic_feed(spark))}
    assert len(rows_by_id) == 1000
    assert rows_by_id["INV-000005"] == (
        *(
            "INV-000005",
            "PROD-00006",
            "WH-006",
            None,
            5,
            5,
            20,
            "2026-01-06T05:00:00Z",
            "BATCH-0006",
        ),
    )
    assert rows_by_id["INV-000007"][FEED_COLUMNS.index("last_updated")] == "bad-ts"
    assert generate_synthetic_feed(spark, 0).isEmpty()
    assert (
        generate_synthetic_feed(spark, 10**6).tail(1)[0].inventory_id == "INV-1000000"
    )


@settings(max_examples=8, deadline=None, derandomize=True)
@given(raw_rows)
def test_every_row_is_valid_or_rejected_and_cleansing_is_idempotent(spark, rows):
    feed_df = make_feed_df(spark, *rows)
    valid_df = valid_reports(feed_df)
    assert valid_df.count() + rejected_rows(feed_df).count() == len(rows)
    renamed_df = valid_df.withColumnRenamed("updated_at", "last_updated")
    replayed_df = renamed_df.withColumns(
        {
            name: F.col(name).cast("string")
            for name in (*QUANTITY_COLUMNS, "last_updated")
        }
    )
    assert rows_of(valid_reports(replayed_df)) == rows_of(valid_df)


def test_documents_have_unique_ids_and_pass_validation(spark, awkward_shop):
    documents_df = build_documents(
        spark.read.parquet(f"{awkward_shop}/inventory_feed.parquet")
    )
    ids = rows_of(documents_df.select("_id"))
    assert ids and len(ids) == len(set(ids))
    assert audit_collection(documents_df).isEmpty()
