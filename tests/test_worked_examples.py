"""Small hand-computed test cases for ties, nulls and boundary values, independent of the SQL statements."""

import json
from datetime import date
from decimal import Decimal

import pytest

from stockroom.jobs import discover_jobs
from stockroom.period import PERIOD_END
from stockroom.schema import FEED_COLUMNS, STOCK_FIELDS
from tests import awkward
from tests.support import rows_of, parse_utc


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables, leaving all other tables empty."""
    return lambda job_name, **tables: rows_of(
        discover_jobs()[job_name](spark, awkward.write_tables(tmp_path, tables))
    )


def document(
    _id, product_id, warehouse_id="W1", available=None, reorder_level=None, **overrides
) -> dict:
    stock = dict(zip(STOCK_FIELDS, (available, 0, 0, reorder_level)))
    return {
        "_id": _id,
        "product_id": product_id,
        "warehouse_id": warehouse_id,
        "stock": stock,
    } | overrides


def product(_id, price=None) -> dict:
    return {"_id": _id, "price": None if price is None else Decimal(price)}


def report(
    inventory_id, timestamp, available, product_id="P1", warehouse_id="W1", batch=None
) -> dict:
    values = (
        inventory_id,
        product_id,
        warehouse_id,
        str(available),
        "1",
        "2",
        "5",
        timestamp,
        batch,
    )
    return dict(zip(FEED_COLUMNS, values)) | {"load_no": 1}


def add(add_id, product_id, timestamp) -> dict:
    return {
        "add_id": add_id,
        "cart_id": 1,
        "product_id": product_id,
        "added_at": parse_utc(timestamp),
    }


def test_orphan_inventory_uses_exact_key_match_and_preserves_stored_quantity(run):
    store = [
        document("listed", "P1", available=1),
        document("case", "p1", available=-4),
        document("padded", "P1 ", None, 7),
        document("empty", ""),
        document("null", None, stock=None),
    ]
    assert run("orphan_inventory", inventory_store=store, products=[product("P1")]) == [
        ("case", "p1", "W1", -4, "not_in_catalog"),
        ("empty", "", "W1", None, "no_product_id"),
        ("null", None, "W1", None, "no_product_id"),
        ("padded", "P1 ", None, 7, "not_in_catalog"),
    ]


def test_abc_classes_change_exactly_at_80_and_95_percent(run):
    units = {
        "a": 40,
        "B": 40,
        "c": 15,
        "d": 5,
        "free": 9,
        "unpriced": 9,
        "negative": -9,
    }
    store = [document(name, name, available=count) for name, count in units.items()] + [
        document("null", "a")
    ]
    products = [product(name, 1) for name in ("a", "B", "c", "d", "negative")] + [
        product("free", 0),
        product("unpriced"),
    ]
    assert run("abc_product_classes", inventory_store=store, products=products) == [
        ("B", 40, 40, 1, 0.4, "A"),
        ("a", 40, 40, 2, 0.8, "A"),
        ("c", 15, 15, 3, 0.95, "B"),
        ("d", 5, 5, 4, 1.0, "C"),
    ]


def test_transfer_plan_matches_largest_surplus_to_largest_deficit(run):
    store = [
        # W2 and W1 each have a surplus of 10. W3 is short by the default reorder level of 25, W4 by 6; W5 is balanced.
        document("1", "P1", "W2", 15, 5),
        document("2", "P1", "W1", 12, 5),
        document("3", "P1", "W1", 3, -1),
        document("4", "P1", "W3", stock=None),
        document("5", "P1", "W4", -2, 6),
        document("6", "P1", "W5", 5, 5),
        document("7", "P1", None, 99, 0),
        # W1's surplus of 7 exactly covers W2's deficit, so W3 receives all 7 units from W4.
        *(
            document(f"P2 {name}", "P2", name, *stock)
            for name, *stock in (("W1", 7, 0), ("W4", 7, 0), ("W2", 0, 7))
        ),
        document("8", "P2", "W3", 0, 7),
    ]
    assert run("warehouse_transfer_plan", inventory_store=store) == [
        ("P1", "W1", "W3", 10),
        ("P1", "W2", "W3", 10),
        ("P2", "W1", "W2", 7),
        ("P2", "W4", "W3", 7),
    ]


def test_allocation_orders_adds_by_time_then_id_and_documents_by_code_point(run):
    store = [
        document("a", "P1", "W1", 1),
        document("Z", "P1", None, 2),
        document("A", "P1", "W9", -3),
    ]
    adds = [add(n, "P1", "2026-01-06") for n in (3, 2, 2, 4)] + [
        add(9, "P1", "2026-01-05")
    ]
    adds += [add(5, None, "2026-01-05"), add(6, "p1", "2026-01-05")]
    assert run("cart_stock_allocation", inventory_store=store, cart_adds=adds) == [
        (2, 1, "P1", 2, "Z", None),
        (3, 1, "P1", 3, "a", "W1"),
        (4, 1, "P1", 4, None, None),
        (6, 1, "p1", 1, None, None),
        (9, 1, "P1", 1, "Z", None),
    ]


def test_daily_stock_is_carried_forward_and_tracks_warehouse_changes(run):
    feed = [
        report("R1", "2026-01-05T23:59:59Z", 10),
        report("R1", "2026-01-05T23:59:59Z", 9),
        report("R2", "2026-01-06T04:00:00+05:30", 0),
        report("R1", "2026-01-07T00:00:00Z", 4, warehouse_id="W2"),
        report("R2", "2026-01-09", 3, warehouse_id="W2"),
        report("", "2026-01-08", 50),
    ]
    assert run("daily_warehouse_stock", inventory_feed=feed) == [
        (date(2026, 1, 5), "W1", 2, 10, 2, 4, 1),
        (date(2026, 1, 7), "W1", 1, 0, 1, 2, 1),
        (date(2026, 1, 7), "W2", 1, 4, 1, 2, 0),
        (date(2026, 1, 9), "W2", 2, 7, 2, 4, 0),
    ]


def test_stock_at_add_time_includes_reports_with_same_timestamp(run):
    feed = [
        report("R1", "2026-01-05T10:00:00Z", 10),
        report("R2", "1970-01-01", 5),
        report("R1", "2026-01-06T10:00:00Z", 7, "P1"),
        report("R1", "2026-01-06T10:00:00Z", 2, "P2"),
    ]
    events = [
        ("P1", "05T09:59:59"),
        ("P1", "05T10:00:00"),
        ("P1", "06T10:00:00"),
        ("P2", "07"),
        (None, "07"),
    ]
    adds = [
        add(n, product_id, f"2026-01-{time}")
        for n, (product_id, time) in enumerate(events)
    ]
    rows = run("stock_at_add_time", inventory_feed=feed, cart_adds=adds + adds[:1])
    assert [row[3:] for row in rows] == [(1, 5), (2, 15), (1, 5), (1, 2), (0, 0)]


def test_days_of_cover_sums_stock_decreases_over_exactly_four_weeks(run):
    times = [
        "2026-02-01",
        "2026-03-01T23:59:59Z",
        "2026-03-02",
        "2026-03-10",
        "2026-03-29T23:59:59Z",
        "2026-03-30",
    ]
    feed = [
        report("R1", time, units)
        for time, units in zip(times, (100, 50, 44, 60, 52, 0))
    ]
    feed += [report("first only", "2026-03-10", 8), report("too late", "2026-03-30", 8)]
    assert run("days_of_cover", inventory_feed=feed) == [
        ("R1", "P1", "W1", 52, 14, 104.0),
        ("first only", "P1", "W1", 8, 0, None),
    ]


def test_stock_ageing_consumes_units_in_fifo_order(run):
    history = [
        ("01-01", 10, "B1"),
        ("02-01", 4, "B1"),
        ("03-01", 9, "B2"),
        ("03-29T00:00:01Z", 12, None),
    ]
    feed = [
        report("R1", f"2026-{time}", units, batch=batch)
        for time, units, batch in history
    ]
    feed += [
        report("R1", "2026-03-29T12:00:00Z", 7, "P2", "W2"),
        report("R1", "2026-03-30", 0),
    ]
    feed += [
        report("R2", "2026-03-29", 1),
        report("R3", "2026-01-01", 5),
        report("R3", "2026-01-02", "n/a"),
    ]
    assert run(
        "stock_ageing",
        inventory_feed=feed,
        products=[product("P1", -1), product("P2", "2.50")],
    ) == [
        ("R1", parse_utc("2026-03-01"), "P2", "W2", "B2", 4, 29, 10),
        (
            "R1",
            parse_utc("2026-03-29T00:00:01"),
            "P2",
            "W2",
            None,
            3,
            0,
            Decimal("7.50"),
        ),
        ("R2", parse_utc("2026-03-29"), "P1", "W1", None, 1, 1, None),
    ]


def test_scan_is_reconciled_against_latest_report_as_of_scan_time(run):
    def make_scan(time, available, product_id="P1", warehouse_id="W1"):
        ids = {
            "inventory_id": "R1",
            "product_id": product_id,
            "warehouse_id": warehouse_id,
        }
        return ids | {
            "available_stock": available,
            "last_updated": parse_utc(f"2026-01-{time}"),
        }

    feed = [
        report("R1", "2026-01-05", 10),
        report("R1", "2026-01-05", 9),
        report("R1", "2026-01-09", "n/a"),
    ]
    scans = [
        make_scan("04", 1),
        make_scan("05", 10),
        make_scan("05", 3),
        make_scan("06", 9),
        make_scan("07", 1, "P2", "W2"),
    ]
    scans += [make_scan("08", 10, warehouse_id="W2"), make_scan("09", 2)]
    assert [
        row[6:]
        for row in run(
            "scanner_reconciliation", inventory_feed=feed, inventory_typed=scans
        )
    ] == [
        (None, None, "unbooked"),
        (10, 0, "agrees"),
        (10, -1, "short"),
        (10, -9, "other_product"),
        (10, 0, "other_warehouse"),
        (0, 2, "over"),
    ]


def test_collection_repair_fixes_reloads_or_quarantines_and_is_idempotent(
    spark, tmp_path
):
    store = [
        document("sound", "P1", "W1", 1, 2, inventory_id="x", last_updated=""),
        document("mend", "", "W1", last_updated="soon", stock=None),
        document("R1", None, "W1", -1, 2, inventory_id="R1", last_updated="2036"),
        document("lost", "P1", None, -1, 2, inventory_id="x", last_updated=""),
    ]
    feed = [report("R1", "2026-01-05", 10), report("R2", "2026-01-05", 10)]
    input_dir = awkward.write_tables(
        tmp_path, {"inventory_store": store, "inventory_feed": feed}
    )
    first_run, second_run = (
        rows_of(
            discover_jobs()["collection_repair"](spark, input_dir, f"{tmp_path}/out")
        )
        for _ in range(2)
    )
    assert first_run == [
        (
            "R1",
            "R1",
            "P1",
            "W1",
            10,
            1,
            2,
            5,
            "2026-01-05T00:00:00Z",
            None,
            PERIOD_END,
            "reloaded",
            2,
        ),
        ("lost", "x", "P1", None, -1, 0, 0, 2, "", None, None, "set_aside", 2),
        ("mend", "mend", "", "W1", 0, 0, 0, 25, "soon", None, None, "mended", 2),
        ("sound", "x", "P1", "W1", 1, 0, 0, 2, "", None, None, "kept", 0),
    ]
    assert second_run == [
        (*row[:-2], "kept", 0) for row in first_run if row[0] != "lost"
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine").select(
        "_id", "faults.path"
    )
    assert rows_of(quarantine_df) == [("lost", ["stock.available", "warehouse_id"])]


VALID_DOCUMENT = dict.fromkeys(
    ("_id", "inventory_id", "product_id", "warehouse_id", "last_updated"), "x"
) | {"stock": dict.fromkeys(STOCK_FIELDS, 0)}


def make_incoming_docs(*docs: dict | str | None) -> list[dict]:
    return [
        {"doc_no": n, "doc": json.dumps(doc) if isinstance(doc, dict) else doc}
        for n, doc in enumerate(docs)
    ]


def test_null_field_counts_as_present_and_stock_fields_are_required_only_if_stock_is_object(
    run,
):
    without_stock = {
        name: value for name, value in VALID_DOCUMENT.items() if name != "stock"
    }
    partial_stock = VALID_DOCUMENT | {
        "_id": 7,
        "stock": {"Available": 1, "reserved": None, "damaged": "1", "reorder_level": 1},
    }
    # The truncated JSON document is synthetic test data.
    docs = make_incoming_docs(
        VALID_DOCUMENT,
        without_stock,
        partial_stock,
        VALID_DOCUMENT | {"stock": None},
        None,
        "[]",
        '{"_id": "x"',
    )
    assert run("validate_required_fields", incoming_docs=docs) == [
        (1, "stock", "missing", "x"),
        (2, "stock.available", "missing", None),
        *((doc_no, "$", "not_an_object", None) for doc_no in (4, 5, 6)),
    ]


def test_field_type_validation_uses_document_store_types(run):
    stock = {
        "available": 2**31 - 1,
        "reserved": 2**31,
        "damaged": 4.0,
        "reorder_level": "37",
    }
    docs = make_incoming_docs(
        VALID_DOCUMENT
        | {
            "stock": stock,
            "pipeline_loaded_at": {"$date": "2026-01-05T00:00:00Z"},
            "extra": None,
        },
        VALID_DOCUMENT
        | {
            "stock": [],
            "batch_number": None,
            "pipeline_loaded_at": "2026-01-05T00:00:00Z",
        },
    )
    assert run("validate_field_types", incoming_docs=docs) == [
        (0, "stock.damaged", "int", "double"),
        (0, "stock.reorder_level", "int", "string"),
        (0, "stock.reserved", "int", "long"),
        (1, "batch_number", "string", "null"),
        (1, "pipeline_loaded_at", "date", "string"),
        (1, "stock", "object", "array"),
    ]


def test_stock_minimum_applies_only_to_numeric_values(run):
    stock = {
        "available": 0,
        "reserved": -0.5,
        "damaged": "-8",
        "reorder_level": -(2**40),
        "lost": -1,
    }
    assert run(
        "validate_stock_minimum", incoming_docs=make_incoming_docs({"stock": stock})
    ) == [
        (0, "stock.reorder_level", -(2.0**40), None),
        (0, "stock.reserved", -0.5, None),
    ]


def test_reorder_alerts_use_inclusive_threshold_and_rank_within_warehouse(run):
    store = [
        document("above", "P1", "W1", 6, 5),
        document("at", "P1", "W1", 5, 5),
        document("b", "P2", "W1", -1, 3),
        document("Z", "P2", "W1", 1, 4),
        document("unknown", None, None, stock=None),
    ]
    assert run(
        "reorder_alerts",
        inventory_store=store,
        products=[product("P1") | {"name": "Tee"}],
    ) == [
        ("Z", "W1", "P2", None, 1, 4, 3, "low", 1),
        ("at", "W1", "P1", "Tee", 5, 5, 0, "low", 3),
        ("b", "W1", "P2", None, 0, 3, 3, "out_of_stock", 2),
        ("unknown", None, None, None, 0, 25, 25, "out_of_stock", 1),
    ]


def test_record_is_stale_after_more_than_30_days_without_valid_report(run):
    feed = [
        report("edge", "2026-02-28", 1),
        report("over", "2026-02-27T23:59:59Z", 1),
        report("over", "2026-03-30", 1),
    ]
    feed += [report("rejected", "2026-03-20", 1, warehouse_id=" ")]
    store = [
        document(name, "P1", available=-1) for name in ("edge", "over", "rejected")
    ]
    assert run("stale_inventory", inventory_store=store, inventory_feed=feed) == [
        ("over", "P1", "W1", -1, parse_utc("2026-02-27T23:59:59"), 30),
        ("rejected", "P1", "W1", -1, None, None),
    ]


def test_duplicates_match_exactly_on_non_empty_product_warehouse_and_batch(run):
    batches = [
        ("b", "B1", 4),
        ("Z", "B1", -2),
        ("c", "B1", 6),
        ("d", "b1", 1),
        ("e", "", 1),
        ("f", "", 1),
    ]
    store = [
        document(_id, "P1", available=units, batch_number=batch)
        for _id, batch, units in batches
    ]
    assert run("duplicate_inventory_records", inventory_store=store) == [
        ("P1", "W1", "B1", 3, "Z", "c", 10, 6)
    ]


def test_damaged_batches_includes_batch_at_exactly_10_percent(run):
    def make_batch_document(_id, batch, available, damaged, warehouse_id="W1"):
        return document(
            _id,
            "P1",
            warehouse_id,
            batch_number=batch,
            stock={"available": available, "damaged": damaged},
        )

    store = [
        make_batch_document("1", "tenth", 9, -5),
        make_batch_document("2", "tenth", None, 1, None),
        make_batch_document("3", "less", 10, 1),
    ]
    store += [
        make_batch_document("4", "nothing", 0, 0),
        make_batch_document("5", "", 0, 9),
    ]
    assert run("damaged_batches", inventory_store=store) == [
        ("tenth", 2, 1, 1, 10, 1, 0.1)
    ]


def test_valuation_treats_zero_price_as_priced_and_negative_price_as_unpriced(run):
    store = [
        document("1", "P1", None, 3),
        document("2", "free", "", 5),
        document("3", "wrong", "", 7),
    ]
    products = [product("P1", "0.10"), product("free", 0), product("wrong", -1)]
    assert run("inventory_valuation", inventory_store=store, products=products) == [
        ("", 3, Decimal("0.30"), 0, 0, 1, 7)
    ]


def test_rollup_sums_do_not_overflow_int32_at_any_level(run):
    int_max = 2**31 - 1
    store = [
        document("1", None, "W1", int_max, 0),
        document("2", "", "W2", int_max, int_max),
    ]
    assert run("stock_rollup", inventory_store=store) == [
        ("product", "", "*", 2, 2 * int_max, 0, 0, 1),
        ("product_warehouse", "", "W1", 1, int_max, 0, 0, 0),
        ("product_warehouse", "", "W2", 1, int_max, 0, 0, 1),
        ("total", "*", "*", 2, 2 * int_max, 0, 0, 1),
        ("warehouse", "*", "W1", 1, int_max, 0, 0, 0),
        ("warehouse", "*", "W2", 1, int_max, 0, 0, 1),
    ]


def test_stock_as_of_excludes_reports_at_cutoff(run):
    feed = [
        report("R1", "2026-02-01", 5),
        report("R1", "2026-02-01", 4),
        report("R1", "2026-03-01", 9),
    ]
    snapshots = [
        (as_of, available)
        for as_of, _, _, _, available, *_ in run("stock_as_of", inventory_feed=feed)
    ]
    assert snapshots == [(parse_utc("2026-03-01"), 5), (parse_utc("2026-04-01"), 9)]


def test_stockout_ends_at_next_in_stock_report(run):
    history = [
        ("05", 0),
        ("06", "n/a"),
        ("07T00:00:00.9Z", 0),
        ("07T00:00:00.9Z", 3),
        ("08", -1),
    ]
    feed = [report("R1", f"2026-01-{time}", units) for time, units in history]
    assert run("stockout_episodes", inventory_feed=feed) == [
        (
            "R1",
            parse_utc("2026-01-05"),
            "P1",
            "W1",
            2,
            parse_utc("2026-01-07T00:00:00.9"),
            3,
            172_800,
        ),
        ("R1", parse_utc("2026-01-08"), "P1", "W1", 1, None, None, None),
    ]


def test_recurring_state_starts_new_period_and_null_differs_from_empty(run):
    feed = [
        report("R1", f"2026-01-0{day}", 1, batch=batch)
        for day, batch in enumerate((None, None, " ", None), 1)
    ]
    rows = run("stock_history_periods", inventory_feed=feed * 2)
    periods = [
        (start.day, end and end.day, *rest[-2:]) for _, start, end, *rest in rows
    ]
    assert periods == [(1, 3, None, 2), (3, 4, "", 1), (4, None, None, 1)]


def test_movement_is_attributed_to_week_and_product_of_later_report(run):
    feed = [report("R1", "2025-12-01", 10), report("R1", "2026-01-11T23:59:59Z", 4)]
    feed += [report("R1", "2026-01-12", 4), report("R1", "2026-01-13", 9, "P2")]
    assert run("stock_movements_weekly", inventory_feed=feed) == [
        ("P1", date(2026, 1, 5), 1, 0, 0, 6),
        ("P1", date(2026, 1, 12), 1, 0, 0, 0),
        ("P2", date(2026, 1, 12), 1, 1, 5, 0),
    ]


def test_price_drift_requires_both_cart_and_catalog_price(run):
    lines = [
        {"id": "P1", "price": 1.005},
        {"id": "P1", "price": 3},
        {"id": 7, "price": 1},
        {"id": "P1", "price": "1"},
    ]
    stored_carts = [
        {"cart_id": 1, "cart": json.dumps([*lines, None])},
        {"cart_id": 2, "cart": "[]"},
    ]
    assert run(
        "cart_price_drift",
        stored_carts=stored_carts,
        products=[product("P1", 2), product("7")],
    ) == [(1, 5, 1, 1, 1, Decimal("4.01"), 4)]


def test_cart_is_blocked_only_if_its_own_demand_exceeds_available_stock(run):
    carts = [["P1"] * 3, ["P1"] * 2, ["P2", None]]
    stored_carts = [
        {"cart_id": n, "cart": json.dumps([{"id": _id} for _id in cart])}
        for n, cart in enumerate(carts)
    ]
    store = [document("1", "P1", available=2), document("2", "P1", available=-9)]
    assert run(
        "cart_stock_check", stored_carts=stored_carts, inventory_store=store
    ) == [
        ("P1", 5, 2, 2, 3, 1),
        ("P2", 1, 1, 0, 1, 1),
    ]


def test_cart_lines_are_numbered_by_time_and_running_total_ignores_unpriced_lines(run):
    adds = [add(3, "P1", "2026-01-06"), add(2, "P1", "2026-01-06")]
    adds += [add(9, "P2", "2026-01-05"), add(1, "p1", "2026-01-05")]
    assert run(
        "price_cart_lines",
        cart_adds=adds * 2,
        products=[product("P1", "0.10"), product("P2")],
    ) == [
        (2, 1, 2, "P1", None, Decimal("0.10"), Decimal("0.10")),
        (3, 1, 3, "P1", None, Decimal("0.10"), Decimal("0.20")),
        (9, 1, 1, "P2", None, None, 0),
    ]


def test_availability_compares_total_stock_to_total_reorder_level_per_product(run):
    store = [
        document("1", "low", "W1", 9, 4),
        document("2", "low", None, 1, 6),
        document("3", "out", stock=None),
    ]
    store += [document("4", "fine", "W1", 26), document("5", "unlisted", "W1", 1)]
    products = [product(name) for name in ("low", "out", "fine", "new")]
    assert [
        (row[0], *row[3:])
        for row in run("catalog_availability", inventory_store=store, products=products)
    ] == [
        ("fine", 1, 26, 1, "in_stock"),
        ("low", 2, 10, 1, "low"),
        ("new", 0, 0, 0, "untracked"),
        ("out", 1, 0, 0, "out_of_stock"),
    ]


def with_load_no(load_no: int, *rows: dict) -> list[dict]:
    return [row | {"load_no": load_no} for row in rows]


def test_turnover_uses_time_weighted_stock_and_tracks_product_changes(run):
    # The period spans twelve weeks from 5 January: 26 January is three weeks in and 16 February is six weeks in.
    feed = [
        report("R1", "2025-12-01", 40),
        report("R1", "2026-01-26", 20),
        report("R1", "2026-02-16", 8, "P2"),
    ]
    feed += [
        report("R2", "2026-01-26", 4),
        report("R2", "2026-03-09", 0),
        report("R2", "2026-03-30", 9, "too late"),
    ]
    feed += [
        report("R3", "2026-01-01", 7, "too early"),
        report("R3", "2026-01-05", 0, "P3"),
    ]
    assert run("stock_turnover", inventory_feed=feed * 2) == [
        ("P1", 17.0, 0.75, 24, 24 / 17),
        ("P2", 4.0, 0.5, 12, 3.0),
        ("P3", 0.0, 0.0, 7, None),
    ]


def test_row_with_two_violations_counts_under_both_but_is_rejected_once(run):
    feed = [
        report("R1", "2026-01-05", 1),
        report(" R1", "2026-01-06", 1, warehouse_id="W1 "),
    ]
    feed += [
        report("", "soon", 1),
        report("R2", "2026-01-05", 1, None),
        report("R3", "2026-01-05", 1, "P1", None),
    ]
    assert run("load_quality_report", inventory_feed=feed) == [
        (1, "", 1, 1, 0, 0, 1, 0, 0, 1.0),
        (1, "W1", 4, 2, 1, 1, 0, 1, 1, 0.5),
    ]


def test_repair_audit_counts_each_value_under_first_matching_category(run):
    values = [
        " ",
        "2e3",
        "n/a",
        "2147483648",
        "-1.5",
        "-0.5",
        ".5",
        "12.75",
        "+5",
        "12.0",
    ]
    feed = [report("R1", "2026-01-05", value) for value in values] + [
        report("R1", "soon", "n/a")
    ]
    assert run("feed_repair_audit", inventory_feed=feed)[:2] == [
        (1, "available_stock", 1, 2, 1, 1, 3, 2),
        (1, "damaged_stock", 0, 0, 0, 0, 0, 10),
    ]


def test_cleansing_trace_lists_only_values_that_change_or_cause_rejection(run):
    feed = [
        report(" R1", "2026-01-05 10:00", "12.7"),
        report("R1", "soon", "12.7", product_id=" "),
    ]
    assert run("feed_cleansing_trace", inventory_feed=feed) == [
        ("available_stock", "12.7", "12", False, 2),
        ("inventory_id", " R1", "R1", False, 1),
        ("last_updated", "soon", None, True, 1),
        ("product_id", " ", "", True, 1),
    ]


def test_column_profile_distinguishes_blank_from_padded_and_breaks_ties_by_code_point(
    run,
):
    feed = [
        report(inventory_id, "2026-01-05", 1)
        for inventory_id in (None, "", "  ", "é🙂 ", "\tR", "a", "a", "B", "B")
    ]
    profiles = {
        row[1]: row[2:] for row in run("feed_column_profile", inventory_feed=feed)
    }
    assert profiles["inventory_id"] == (9, 1, 2, 1, 6, 3, "B", 2)
    assert profiles["batch_number"] == (9, 9, 0, 0, 0, None, None, 0)


def test_reports_with_same_timestamp_conflict_if_cleansed_values_differ(run):
    feed = [
        report("R1", "2026-01-05T10:00:00Z", 3),
        report("R1", "2026-01-05T15:30:00+05:30", 8),
    ]
    feed += [report("R1", "2026-01-06", 1, batch=batch) for batch in (None, "", " ")]
    feed += [report("R2", "2026-01-06", available) for available in ("4", "4.9")]
    assert run("feed_version_conflicts", inventory_feed=feed) == [
        ("R1", parse_utc("2026-01-05T10:00"), 2, 3, 8, False),
        ("R1", parse_utc("2026-01-06"), 2, 1, 1, True),
    ]


def test_row_is_late_only_if_older_than_latest_timestamp_of_prior_loads(run):
    feed = with_load_no(
        1,
        report("R1", "2026-01-05T00:01:00", 1),
        report("R2", "2026-01-05T00:01:00", 1),
    )
    feed += with_load_no(
        3,
        report("R1", "2026-01-05T00:00:00.5", 1),
        report("R2", "2026-01-05T00:00:30", 1),
        feed[1],
    )
    assert run("feed_late_rows", inventory_feed=feed) == [
        (1, 2, 0, 2, 0, None),
        (3, 3, 2, 2, 1, 59),
    ]


def test_source_uris_are_resolved_verbatim_and_redacted_for_logging(run):
    # The credentials are dummy values.
    sources = [
        ("", "xml"),
        ("HTTPS://me:pw@host/a?k=1#f", None),
        ("az://box//a%20b?s", "XML"),
        ("ftp://h/a", "xml"),
    ]
    files = [
        {"file_id": n, "source_uri": uri, "source_format": fmt}
        for n, (uri, fmt) in enumerate(sources)
    ]
    assert run(
        "feed_source_resolution",
        feed_files=[*files, {"file_id": 4, "source_uri": "~/a.csv"}],
    ) == [
        (0, "synthetic", "xml", None, None, None, "synthetic-generator"),
        (1, "http", "csv", None, None, None, "HTTPS://host/a"),
        (2, "blob", "xml", "unsupported_format", "box", "a%20b", "az://box//a%20b"),
        (3, "unsupported", "xml", "unsupported_scheme", None, None, "ftp://h/a"),
        (4, "local", "csv", None, None, "~/a.csv", "~/a.csv"),
    ]


def make_stored_document(inventory_id: str, timestamp: str, available: int) -> dict:
    """Build the stored document that ingesting the equivalent ``report`` row would produce."""
    stock = dict(zip(STOCK_FIELDS, (available, 1, 2, 5)))
    return document(
        inventory_id,
        "P1",
        inventory_id=inventory_id,
        stock=stock,
        last_updated=timestamp,
    )


def test_change_log_emits_one_row_per_changed_field(run):
    store = [
        make_stored_document(inventory_id, "2026-01-05T00:00:00Z", units)
        for inventory_id, units in (("same", 3), ("R1", -2), ("idle", 1))
    ]
    feed = [
        report("same", "2026-01-05", 3),
        report("R1", "2026-01-05", -2, batch=""),
        report("new", "2026-01-05", 1),
    ]
    assert run("collection_change_log", inventory_feed=feed, inventory_store=store) == [
        ("R1", "batch_number", "update", None, ""),
        ("R1", "stock.available", "update", "-2", "0"),
        ("new", "_id", "insert", None, "new"),
    ]


def test_upsert_replaces_only_if_newer_at_second_precision_or_stored_timestamp_is_unparseable(
    run,
):
    stored_times = {
        "earlier": "2026-01-04T23:59:59Z",
        "equal": "2026-01-05T00:00:00Z",
        "idle": None,
        "vague": "2030-01-01",
    }
    store = [
        make_stored_document(inventory_id, time, 1)
        for inventory_id, time in stored_times.items()
    ]
    feed = [
        report(inventory_id, "2026-01-05T00:00:00.9", 7)
        for inventory_id in ("earlier", "equal", "vague", "new")
    ]
    merged = run("upsert_newer_only", inventory_feed=feed, inventory_store=store)
    assert [(row[0], row[4], row[-1]) for row in merged] == [
        ("earlier", 7, "replaced"),
        ("equal", 1, "skipped"),
        ("idle", 1, "kept"),
        ("new", 7, "inserted"),
        ("vague", 7, "replaced"),
    ]


def test_upsert_counts_compare_each_load_with_previous_collection_state(run):
    feed = with_load_no(
        1, report("R1", "2026-01-05T00:00:00.5", 3), report("R2", "2026-01-05", 1)
    )
    feed += with_load_no(2, report("R1", "soon", 3)) + with_load_no(
        4, report("R1", "2026-01-01", 3), feed[1]
    )
    store = [
        make_stored_document(inventory_id, "2026-01-05T00:00:00Z", 3)
        for inventory_id in ("R1", "idle")
    ]
    assert run(
        "upsert_counts_per_load", inventory_feed=feed, inventory_store=store
    ) == [
        (1, 1, 0, 1, 2, 3),
        (2, 0, 0, 0, 0, 3),
        (4, 0, 1, 1, 2, 3),
    ]


def test_outlier_requires_eight_versions_and_score_above_ten(run):
    counts = {
        "R1": [10, 10, 10, 10, 11, 11, 20, 21],
        "few": [1, 1, 1, 1, 1, 1, 900],
        "edge": [5] * 7 + [15],
    }
    feed = [
        report(inventory_id, f"2026-01-1{day}", units)
        for inventory_id in counts
        for day, units in enumerate(counts[inventory_id])
    ]
    assert run("stock_count_outliers", inventory_feed=feed * 2) == [
        ("R1", parse_utc("2026-01-17"), 21, 10.5, 0.5, 10.5)
    ]


def test_field_census_counts_top_level_fields_of_valid_json_objects(run):
    # The truncated JSON document is synthetic test data.
    docs = [
        '{"a": 1',
        "[1]",
        '{"a": 1.5, "A": null}',
        '{"a": 2, "b": {"c": true}}',
        None,
    ]
    assert run(
        "catalog_field_census",
        product_exports=[{"export_no": n, "doc": d} for n, d in enumerate(docs)],
    ) == [
        ("A", "null", 1, 0.5, 2),
        ("a", "number", 2, 1.0, 2),
        ("b", "object", 1, 0.5, 3),
    ]


def test_daily_top_ten_products_are_ranked_by_add_count_then_id(run):
    adds = [
        add(n, name, "2026-01-05T23:59:59") for n, name in enumerate("abcdefghijkk??")
    ]
    adds += [adds[0], add(99, "a", "2026-01-06")]
    rows = run(
        "top_products_daily",
        cart_adds=adds,
        products=[product("k", 3), *map(product, "abcdefghij")],
    )
    assert "".join(row[2] for row in rows) == "kabcdefghia"
    assert rows[0] == (date(2026, 1, 5), 1, "k", None, 2, 1, 6)
    assert rows[-1] == (date(2026, 1, 6), 1, "a", None, 1, 1, None)


def test_cart_add_is_counted_once_in_each_of_four_sliding_windows(run):
    adds = [add(1, "P1", "2026-01-05T10:45"), add(2, "unlisted", "2026-01-05T10:14:59")]
    windows = run(
        "stream_add_activity", cart_adds=adds * 2, products=[product("P1", 4)]
    )
    assert [(f"{start:%H:%M}", *counts) for start, _, *counts in windows] == [
        *((start, 1, 1, 0) for start in ("09:15", "09:30", "09:45")),
        ("10:00", 2, 1, 4),
        *((start, 1, 0, 4) for start in ("10:15", "10:30", "10:45")),
    ]


def test_stockout_flags_adds_for_exactly_24_hours_regardless_of_restocks(run):
    feed = [
        report("R2", "2026-01-05", 0),
        report("R1", "2026-01-05", "n/a"),
        report("R1", "2026-01-05T01:00", 9),
    ]
    times = [
        "2026-01-04T23:59:59",
        "2026-01-05",
        "2026-01-06",
        "2026-01-06T00:00:00.000001",
    ]
    adds = [add(n, "P1", time) for n, time in enumerate(times)] + [
        add(9, "P2", times[1])
    ]
    assert run("stream_adds_after_stockout", inventory_feed=feed, cart_adds=adds) == [
        (n, 1, "P1", parse_utc(times[n]), parse_utc("2026-01-05"), "R1") for n in (1, 2)
    ]
