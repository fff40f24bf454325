"""A small shop dataset full of edge cases and malformed data.

Values come from small pools, so ties and duplicates are common. Keys are skewed: one record, product
and cart each account for a third of the rows. All data is synthetic, including the credentials and
the deliberately corrupted documents.
"""

import json
import random
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stockroom.schema import FEED_COLUMNS, QUANTITY_COLUMNS, STOCK_FIELDS
from tests.support import parse_utc

_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
_TIME = pa.timestamp("us", "UTC")
_FEED_TYPES = dict.fromkeys(FEED_COLUMNS, _TEXT)
_QUANTITY_TYPES = dict(zip(QUANTITY_COLUMNS, (_LONG, pa.float64(), _INT, _LONG)))
SCHEMAS = {
    "inventory_feed": _FEED_TYPES | {"load_no": _INT},
    "inventory_typed": _FEED_TYPES
    | _QUANTITY_TYPES
    | {"last_updated": _TIME, "scanner": _TEXT},
    "feed_files": {
        "file_id": _LONG,
        "source_uri": _TEXT,
        "source_format": _TEXT,
        "body": _TEXT,
    },
    "inventory_store": dict.fromkeys(
        ("_id", "inventory_id", "product_id", "warehouse_id"), _TEXT
    )
    | {"stock": pa.struct(dict.fromkeys(STOCK_FIELDS, _INT))}
    | {"last_updated": _TEXT, "batch_number": _TEXT, "pipeline_loaded_at": _TIME},
    "incoming_docs": {"doc_no": _LONG, "doc": _TEXT},
    "products": {
        "_id": _TEXT,
        "name": _TEXT,
        "price": pa.decimal128(18, 2),
        "image_url": _TEXT,
    },
    "product_exports": {"export_no": _LONG, "doc": _TEXT},
    "stored_carts": {"cart_id": _LONG, "cart": _TEXT},
    "cart_adds": {
        "add_id": _LONG,
        "cart_id": _LONG,
        "product_id": _TEXT,
        "added_at": _TIME,
    },
}

RECORD_IDS = [f"R{n}" for n in range(24)] + [
    "r1",
    "\tR2",
    "R\N{NO-BREAK SPACE}3",
    "Ŕ",
    "😀",
    "Ｒ",
]
PRODUCTS = [f"P{n}" for n in range(10)] + ["p1", "17", "Ṕ,*"]
WAREHOUSES = ["W1", "W2", "W3", "w1", "*", "7"]
BATCHES = [None, "", " ", "B1", " B1 ", "B2", "B3", "b, 4", 'B"5', "खेप", "B" * 2000]
BLANKS = [None, "", "  "]
EDGE_CASE_QUANTITIES = [
    *(
        None,
        "",
        " ",
        "n/a",
        "2e3",
        "1,450",
        "7 pcs",
        ".",
        "-",
        "+5",
        "007",
        " 12 ",
        "\t9\n",
        "12.",
        "12.0",
    ),
    *(
        "12.75",
        ".5",
        "-.5",
        "-4.9",
        "-0",
        "-7",
        "2147483647",
        "2147483647.9",
        "2147483648",
        "-2147483648",
    ),
    *("-2147483649", "9" * 30, "0" * 20 + "3", "١٢"),
]
EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        "pending",
        "now",
        "31/01/2026",
        "10:20:00",
        "2026-02-30",
        "2026-01-04 25:61:00Z",
    ),
    *(
        "0000-00-00 00:00:00",
        "2026",
        "2026-02",
        "1970-01-01T00:00:00Z",
        "2036-02-07T06:28:16Z",
    ),
    *(
        "2026-02-01",
        "2026-02-28T00:00:00Z",
        "2026-03-02",
        "2026-03-16",
        "2026-03-30",
        "2026-04-01",
    ),
]
NAMES = [
    *(
        None,
        "",
        " ",
        'Kid\'s "Best" \\ <b>Tee</b>',
        "Crêpe Kurta",
        "CRÊPE  kurta\tKurta",
        "a b c d e",
    ),
    *("e d c b a", "a b c d", "a b c d e f", "a b c d x", "long " * 500),
]
PRICES = [
    None,
    *map(Decimal, ("0", "-5.50", "0.01", "10", "10", "249.99", "1299", "99999999.99")),
]
MALFORMED_JSON = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    "[{}]",
    "{",
    '{"_id":"R1"',
    "{} x",
    "{}{}",
    "{}}",
]
URIS = [
    *(
        None,
        "",
        "az://box//in/a.JSON?sig=made-up",
        "AZ://box",
        "ftp://old.example/a.csv",
        "s3://b/a.csv",
    ),
    *(
        "https://user:made@up@feeds.example:8443/v1.2/a.tar.gz?token=made-up#top",
        "HTTP://feeds.example",
    ),
    *(
        "http://feeds.example/a.b/stock#x.json",
        "https://feeds.example/.hidden",
        "file:///srv/a%20b.csv",
    ),
    *(
        "FILE://host/srv/a.csv?x",
        "/srv/réception/a@b.csv",
        "~/drop/a.csv",
        " https://feeds.example/a.csv",
    ),
]


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every shop table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def rows(seed: int = 0) -> dict[str, list[dict]]:
    generator = _RowGenerator(seed)
    feed = generator.repeated(
        [
            generator.report() | {"load_no": generator.choice([1, 2, 3, 5])}
            for _ in range(600)
        ]
    )
    # A load with no valid rows.
    feed.append(generator.report() | {"last_updated": None, "load_no": 4})
    stored_ids = RECORD_IDS[4:] + [f"S{n}" for n in range(60)] + ["", "R0"]
    return {
        "inventory_feed": feed,
        "inventory_typed": generator.repeated(
            [generator.typed_report() for _ in range(150)]
        ),
        "feed_files": [generator.delivery(file_id) for file_id in range(-3, 57)],
        "inventory_store": [generator.stored_document(_id) for _id in stored_ids],
        "incoming_docs": [
            {"doc_no": n, "doc": generator.offered_document()} for n in range(300)
        ],
        "products": [
            generator.product(_id)
            for _id in PRODUCTS[:8] + PRODUCTS[11:] + [f"Q{n}" for n in range(30)]
        ],
        "product_exports": [
            {"export_no": n, "doc": generator.exported_product()} for n in range(150)
        ],
        "stored_carts": [
            {"cart_id": cart_id, "cart": generator.cart()} for cart_id in range(50)
        ]
        + [{"cart_id": -1, "cart": "null"}],
        "cart_adds": generator.repeated(
            [generator.add(add_id) for add_id in range(700)]
        ),
    }


class _RowGenerator(random.Random):
    def skewed(self, pool):
        return pool[0] if self.random() < 1 / 3 else self.choice(pool)

    def mostly(self, default, edge_cases, edge_case_rate=0.15):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def repeated(self, records: list[dict]) -> list[dict]:
        records += self.choices(records, k=len(records) // 10) + records[:1] * 20
        self.shuffle(records)
        return records

    def instant(self):
        days = timedelta(days=self.choice([0, 1, 20, 27, 54, 56, 57, 69, 70, 83]))
        minutes = timedelta(minutes=self.choice([0, 15, 30, 60, 61, 95, 600]))
        return (
            parse_utc("2026-01-05")
            + days
            + minutes
            + timedelta(microseconds=self.choice([0, 0, 0, 1, 750000]))
        )

    def identifier(self, pool):
        name = self.skewed(pool)
        return self.mostly(name, [*BLANKS, f" {name}", f"{name}  "], 0.12)

    def report(self) -> dict:
        time = self.instant().replace(tzinfo=None)
        timestamp_strings = [
            f"{time.isoformat()}Z",
            f" {time} ",
            f"{(time + timedelta(minutes=330)).isoformat()}+05:30",
        ]
        report = {
            "inventory_id": self.identifier(RECORD_IDS),
            "product_id": self.identifier(PRODUCTS),
            "warehouse_id": self.identifier(WAREHOUSES),
            "last_updated": self.mostly(
                self.choice(timestamp_strings), EDGE_CASE_TIMESTAMPS
            ),
            "batch_number": self.choice(BATCHES),
        }
        for name in QUANTITY_COLUMNS:
            report[name] = self.mostly(
                self.choice(["0", "0", "3", "25", "40"]), EDGE_CASE_QUANTITIES
            )
        # The hot key often repeats its state, which produces runs of identical versions.
        if report["inventory_id"] == RECORD_IDS[0] and self.random() < 0.7:
            report |= dict.fromkeys(
                ("product_id", "warehouse_id", "batch_number"), "P0"
            )
            report |= dict.fromkeys(QUANTITY_COLUMNS, "0")
        return report

    def typed_report(self) -> dict:
        return self.report() | {
            "available_stock": self.choice([None, -1, 5, 2**31 - 1, 2**31, -(2**40)]),
            "reserved_stock": self.choice(
                [None, 2.9, -0.5, 2147483647.5, 1e30, float("nan"), float("inf")]
            ),
            "damaged_stock": self.choice([None, -3, 4]),
            "reorder_level": self.choice([None, -3, 7, 2**32 + 9]),
            "last_updated": self.mostly(self.instant(), [None]),
        }

    def delivery(self, file_id: int) -> dict:
        source_format = self.choice(
            [None, "csv", "CSV", "json", "Json", "json", "parquet", "xml"]
        )
        columns = self.sample([*FEED_COLUMNS, "aisle"], self.mostly(10, [9], 0.3))
        column_mapping = {
            name: self.mostly(name, [name.title()], 0.04) for name in columns
        }
        reports = [self.report() for _ in range(self.choice([0, 1, 8, 20]))]
        lines = (
            self.json_lines if str(source_format).lower() == "json" else self.csv_lines
        )(column_mapping, reports)
        lines.insert(self.randrange(len(lines) + 1), self.choice(["", "  "]))
        line_ending = self.choice(["\n", "\r\n"])
        body = self.mostly(
            line_ending.join(lines) + self.choice(["", line_ending]), [None, "", "\n"]
        )
        uri = URIS[file_id % len(URIS)]
        return {
            "file_id": file_id,
            "source_uri": uri,
            "source_format": source_format,
            "body": body,
        }

    def csv_lines(self, column_mapping: dict, reports: list[dict]) -> list[str]:
        def format_cell(value):
            text = (value or "").replace("\n", "")
            needs_quotes = "," in text or '"' in text or self.random() < 0.1
            return '"' + text.replace('"', '""') + '"' if needs_quotes else text

        lines = [",".join(map(format_cell, column_mapping.values()))]
        for report in reports:
            cells = [format_cell(report.get(name)) for name in column_mapping]
            lines.append(
                ",".join(self.mostly(cells, [cells[:-2], [*cells, "surplus"]]))
            )
        return lines

    def json_lines(self, column_mapping: dict, reports: list[dict]) -> list[str]:
        warehouses = self.mostly(
            None, [[7], [7, 8.5], [True], [None], [7, "W1"], [{}]], 0.5
        )
        lines = []
        for report in reports:
            report |= {
                name: self.mostly(report[name], [4, -4, 2.9, 2**40, True], 0.5)
                for name in QUANTITY_COLUMNS
            }
            if warehouses:
                report["warehouse_id"] = self.choice(warehouses)
            line = json.dumps(
                {
                    key: report.get(name)
                    for name, key in column_mapping.items()
                    if self.random() < 0.97
                }
            )
            lines.append(
                self.mostly(line, [line[:-1], f"{line} x", "upload interrupted", "[1]"])
            )
        return lines

    def stored_document(self, _id: str) -> dict:
        stock = {
            name: self.choice([None, -2, 0, 1, 2, 25, 60, 2**31 - 1])
            for name in STOCK_FIELDS
        }
        edge_case_times = [
            None,
            "see book",
            "2026-02-30T00:00:00Z",
            "2030-01-01",
            "2040-01-01T00:00:00Z",
        ]
        return {
            "_id": _id,
            "inventory_id": self.mostly(_id, BLANKS),
            "product_id": self.identifier(PRODUCTS),
            "warehouse_id": self.identifier(WAREHOUSES),
            "stock": self.mostly(stock, [None, {}]),
            "last_updated": self.mostly(
                f"{self.instant():%Y-%m-%dT%H:%M:%SZ}", edge_case_times, 0.4
            ),
            "batch_number": self.skewed(["B2", "a\\b\n", *BATCHES]),
            "pipeline_loaded_at": self.mostly(self.instant(), [None]),
        }

    def spoiled(self, fields: dict, error_rate: float) -> dict:
        """Corrupt random fields by dropping them, uppercasing their names or changing their types."""
        bad_values = [
            None,
            True,
            -8,
            "-8",
            4.0,
            -2.5,
            2**31,
            -(2**31) - 1,
            [1],
            {},
            {"$date": "2026-01-05T00:00:00Z"},
        ]
        retained_keys = [name for name in fields if self.random() > error_rate / 2]
        return {
            self.mostly(n, [n.upper()], error_rate / 2): self.mostly(
                fields[n], bad_values, error_rate
            )
            for n in retained_keys
        }

    def offered_document(self) -> str | None:
        _id = self.skewed(RECORD_IDS)
        date = {
            "$date": self.choice(["2026-01-05T10:00:00Z", "2026-01-05T10:00:00.250Z"])
        }
        invalid_dates = [
            date["$date"],
            date | {"x": 1},
            {"$date": "2026-02-30T00:00:00Z"},
            {"$date": 5},
        ]
        document = {
            "_id": _id,
            "inventory_id": self.choice([_id, ""]),
            "product_id": " P1",
            "warehouse_id": "W1",
            "stock": self.spoiled(
                {n: self.choice([0, 9, 2**31 - 1]) for n in (*STOCK_FIELDS, "other")},
                0.04,
            ),
            "last_updated": "whenever",
            "batch_number": "खेप",
            "pipeline_loaded_at": self.mostly(date, invalid_dates),
        }
        return self.mostly(json.dumps(self.spoiled(document, 0.04)), MALFORMED_JSON)

    def product(self, _id: str) -> dict:
        return {
            "_id": _id,
            "name": self.choice(NAMES),
            "price": self.choice(PRICES),
            "image_url": self.choice([None, "", "a.jpg"]),
        }

    def exported_product(self) -> str | None:
        document = {
            "_id": self.mostly(
                self.skewed(PRODUCTS), [17, "", {"$oid": "Q1"}, {"$oid": 5}], 0.3
            ),
            "name": self.choice([*NAMES, 5012]),
            "price": self.choice(
                [10, 1.005, -2.675, "10", "7.125", "2e3", "on request", 10**17, 1e2]
            ),
            "image_url": self.choice(["", "a.jpg"]),
            self.choice(["image", "Price", "a.b", ""]): self.choice(
                [[], {"x": 1}, False]
            ),
        }
        return self.mostly(
            json.dumps(self.spoiled(document, 0.1), ensure_ascii=False),
            [*MALFORMED_JSON, "{}"],
        )

    def cart(self) -> str | None:
        def make_line_item():
            price = self.choice([10, 249.99, 1.005, -3, "749", 10**17])
            fields = {
                "id": self.mostly(self.skewed(PRODUCTS), [17]),
                "name": self.choice(NAMES),
                "price": price,
            }
            return self.mostly(self.spoiled(fields, 0.1), [None, 5, "P0", [fields]])

        text = json.dumps([make_line_item() for _ in range(self.choice([0, 1, 3, 12]))])
        return self.mostly(
            text, [*MALFORMED_JSON, text[:-1], f"{text}]", " null "], 0.35
        )

    def add(self, add_id: int) -> dict:
        return {
            "add_id": add_id - 100,
            "cart_id": self.skewed(range(3, 70)),
            "product_id": self.mostly(self.skewed(PRODUCTS), [*BLANKS, " P1"], 0.08),
            "added_at": self.instant(),
        }
