"""Builders for small synthetic corpora, including edge-case rows."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from seasonbook.llm.tables import SCHEMAS

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = """
    doc_key text_key salt count rank line words block node component item seed ids content payload
    kept score n_tokens removed_lines runs segment stratum metadata a.b""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n",
    "x",
    "12 345.6 #$%",
    "It's  <|endoftext|> we'll see \x1c\x85 \n\n  done ",
    "Ünï ÜNÏ é 你好，世界。🏀👩‍👩‍👧 \x00 привет",
]


def random_text(
    seed: object, n_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def text_key(text: str) -> int:
    """Return the same hash of the text as Spark's `xxhash64`."""
    return int.from_bytes(xxhash.xxh64_digest(text.encode(), seed=42), signed=True)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from the rows, with a dummy column for each of `CONFLICTING_COLUMNS`."""
    rows, empty_df = list(rows), spark.createDataFrame([], schema).limit(0)
    records = [dict(zip(empty_df.columns, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, empty_df.toArrow().schema)
    df = spark.createDataFrame(arrow_table, schema).coalesce(2) if rows else empty_df
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("clash")))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text, ...) tuples; omitted columns are null."""
    return table(spark, rows, SCHEMAS["documents"])


def with_edge_case_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Enumerate the texts and `EDGE_CASE_TEXTS`; add a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, random_text("reused id", 70)),
        (None, random_text("no id", 70)),
    ]


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()
