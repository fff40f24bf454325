"""Small corpora shared by the text operator tests. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "plain words, twice:  spaced   out \n\n and\tindented\r\n",
    "It's they'RE we'll 'd x's.'t 3.14 1,000!? ...",
    "a<|endoftext|>b  <|endoftext|> c <|endoftext|>",
    "naïve café. Ελληνικά, русский; 日本語。 한국어 🙂🙂 👩‍👩‍👧",
    "no-break\u00a0 space\u2003 here\u3000 \u0085 x\u1680  y \x1c \x00 z\u2028",
    "x" * 3000 + " " + "é" * 30,
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0 and a single source."""
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "web") for doc_id, text in enumerate(texts)],
    )


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic text from random pseudo-words."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "be",
        "cor",
        "de",
        "en",
        "fa",
        "gé",
        "hu",
        "il",
        "ka",
        "ne",
        "ro",
        "su",
        "ve",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def stored(folder: str, table_name: str) -> list[dict]:
    """Read a Parquet table's rows without Spark."""
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def query_table(folder: str, table_name: str, sql: str) -> pa.Table:
    """Run a DuckDB SQL query against one Parquet table in ``folder``."""
    with duckdb.connect() as connection:
        connection.register(
            table_name, pq.read_table(Path(folder) / f"{table_name}.parquet")
        )
        return connection.sql(sql).to_arrow_table()
