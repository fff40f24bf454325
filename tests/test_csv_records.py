"""Tests for reading multiline CSV across input splits, using Python's csv module as the reference."""

import csv
import io
import random
import re
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.functions import delimited
from stockroom.plans.ingest.run import run_ingest
from stockroom.schema import FEED_COLUMNS
from stockroom.session import configure
from stockroom.sources import csv_records, deliveries
from stockroom.sources.addresses import Source
from stockroom.sources.feeds import locate, read_feed
from tests.support import physical_plan, rows_of, make_df

HEADER = ",".join(FEED_COLUMNS)


@pytest.fixture
def small_splits(spark):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


def generate_edge_case_csv(seed: int, num_rows: int) -> str:
    """Generate CSV with record-like cells, unescaped quotes, blank lines and one cell spanning several splits."""
    rng = random.Random(seed)

    def generate_cell() -> str:
        if rng.random() < 0.3:
            return rng.choice(["", "plain", '5" nail', "back\\slash", " é "])
        parts = rng.choices(
            ["\n", "\r\n", "\r", '""', ",", "x", "1,2,3", "\n\n", "語"],
            k=rng.randrange(6),
        )
        return f'"{"".join(parts)}"'

    records = [
        f"{seed}-{i},{generate_cell()},{generate_cell()}" for i in range(num_rows)
    ]
    records.insert(num_rows // 2, f'{seed}-long,"' + "no,quote,here\n" * 500 + '",end')
    return "n,a,b\n" + "".join(
        record + rng.choice(["\n", "\r\n", "\n\n"]) for record in records
    )


def reference_parse_csv(*texts: str) -> list[tuple]:
    rows = (
        row
        for text in texts
        for row in list(csv.reader(io.StringIO(text, newline="")))[1:]
        if row
    )
    return sorted(tuple(cell or None for cell in row) for row in rows)


def test_has_unclosed_quote_matches_python_csv_reader(spark):
    rng = random.Random(0)
    lines = sorted(
        {"".join(rng.choices('",a', k=rng.randrange(1, 9))) for _ in range(3000)}
    )
    actual_df = make_df(spark, "line string", zip(lines)).select(
        "line", delimited.has_unclosed_quote(F.col("line"))
    )
    assert rows_of(actual_df) == [
        (line, len(list(csv.reader([f"{line}\n", "next\n"]))) == 1) for line in lines
    ]


@pytest.mark.parametrize("broadcast_splits", [0, 1000])
def test_reassembles_records_across_split_and_batch_boundaries(
    small_splits, tmp_path, monkeypatch, broadcast_splits
):
    monkeypatch.setattr(csv_records, "MAX_BROADCAST_SPLITS", broadcast_splits)
    texts = generate_edge_case_csv(broadcast_splits, 500), generate_edge_case_csv(
        broadcast_splits + 1, 40
    )
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.csv").write_bytes(text.encode())
    source = Source.resolve(str(tmp_path))
    partitions_df = (
        locate(small_splits, source)
        .lines()
        .select("file_id", F.spark_partition_id())
        .distinct()
    )
    assert (
        min(count for _, count in rows_of(partitions_df.groupBy("file_id").count()))
        >= 4
    )
    assert rows_of(
        read_feed(small_splits, source).drop("_corrupt_record")
    ) == reference_parse_csv(*texts)


def test_reads_multiline_header_with_partition_columns_and_rejects_mixed_headers(
    spark, tmp_path
):
    (tmp_path / "load_no=3").mkdir()
    (tmp_path / "load_no=3/a.csv").write_text('id,"two\nlines",,ID\n1,2,3,4,5\n6')
    feed_df = read_feed(spark, Source.resolve(str(tmp_path))).drop("_corrupt_record")
    assert feed_df.columns == ["id0", "two\nlines", "_c2", "ID3", "load_no"]
    assert rows_of(feed_df) == [("1", "2", "3", "4", 3), ("6", None, None, None, 3)]
    (tmp_path / "load_no=3/b.csv").write_text("other\n1")
    with pytest.raises(csv_records.MixedHeadersError):
        read_feed(spark, Source.resolve(str(tmp_path)))


@pytest.mark.parametrize("per_file", [False, True])
def test_ingest_counts_records_and_quarantines_unterminated_record(
    spark, tmp_path, per_file
):
    template = "R%d,%s,W1,1,1,1,1,2026-01-05,%s"
    # The last record is deliberately truncated.
    records = [
        template % (1, "P1", '"B\n7"'),
        template % (2, "", '"B\r\n8"'),
        template % (3, "P1", '"B\nnever closed'),
    ]
    (tmp_path / "feed.csv").write_bytes("\r\n".join([HEADER, *records]).encode())
    result = run_ingest(
        spark, f"{tmp_path}/documents", f"{tmp_path}/feed.csv", per_file=per_file
    )
    assert rows_of(result.documents.select("_id", "batch_number")) == [("R1", "B\n7")]
    rejected_df = result.quarantine.select(
        "batch_number", "broken_line" if per_file else "_corrupt_record"
    )
    assert rows_of(rejected_df) == [(None, records[2]), ("B\r\n8", None)]
    assert (result.summary.input_records, result.summary.invalid_records) == (3, 2)


def test_oversized_record_is_emitted_as_fragments_without_data_loss(
    small_splits, tmp_path
):
    oversized_record = '1,"' + "\n".join(map(str, range(1500))) + '"'
    (tmp_path / "a.csv").write_text(f'{oversized_record}\n2,"a\nb"\n')
    records_df = csv_records.assemble_records(
        locate(small_splits, Source.resolve(str(tmp_path))).lines(), max_bytes=100
    )
    *fragments, last = (
        records_df.orderBy("position").select("line", "is_broken").collect()
    )
    assert "\n".join(
        fragment.line for fragment in fragments
    ) == oversized_record and last == ('2,"a\nb"', False)
    assert all(
        fragment.is_broken and len(fragment.line) < 100 for fragment in fragments
    )


def test_cell_splitting_matches_reference_for_all_short_lines(spark):
    def reference_split_cells(line: str) -> list[str]:
        raw_cells = re.findall(r',("(?:[^"]|"")*+"(?=,|$)|[^,]*)', f",{line}")
        return [
            cell[1:-1].replace('""', '"') if re.fullmatch('".*"', cell) else cell
            for cell in raw_cells
        ]

    lines = sorted(
        "".join(chars)
        for length in range(1, 10)
        for chars in product('",é', repeat=length)
    )
    actual_df = make_df(spark, "line string", zip(lines)).select(
        "line", delimited.cells(F.col("line"))
    )
    assert rows_of(actual_df) == [(line, reference_split_cells(line)) for line in lines]


def test_header_inference_avoids_sort_aggregate(spark, tmp_path, monkeypatch):
    (tmp_path / "feed.csv").write_text(
        f"\n \n{HEADER}\nR1,P1,W1,1,1,1,1,2026-01-01,B1\n"
    )
    monkeypatch.setattr(storage, "materialize", lambda df, _: df)
    layouts_df = deliveries.infer_csv_layouts(
        locate(spark, Source.resolve(str(tmp_path), "csv")).records()
    )
    assert "SortAggregate" not in physical_plan(layouts_df)
    assert rows_of(layouts_df.select("places")) == [(list(range(9)),)]


def test_ends_in_quotes_matches_python_csv_reader_from_both_initial_states():
    lines = [
        "".join(chars)
        for length in range(10)
        for chars in product('",é', repeat=length)
    ]
    for prefix, actual in zip(
        ("", '"'), csv_records._ends_in_quotes(pa.record_batch({"line": lines}))
    ):
        assert actual.tolist() == [
            len(list(csv.reader([f"{prefix}{line}\n", "next\n"]))) == 1
            for line in lines
        ]


def test_multiline_records_are_not_reparsed_downstream(spark, tmp_path):
    (tmp_path / "feed.csv").write_text('n,note\n1,"two\nlines"\n')
    feed_df = read_feed(spark, Source.resolve(str(tmp_path), "csv"))
    assert "regexp_extract_all" not in physical_plan(feed_df)
    assert rows_of(feed_df) == [("1", "two\nlines", None)]
