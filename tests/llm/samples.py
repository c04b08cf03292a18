"""Small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratemill import statements
from ratemill.operators.frames import create_local_frame

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "ONE",
    "Ärger ärger \U0001f600 non\xa0breaking\u2003space nul\x00byte",
    "a b c\r\n\r\na b c\n a b c\n\n",
    "x" * 5000,
]


def generate_text(seed: int, n_words: int, words_per_line: int = 10**9) -> str:
    """Generate random text that is very unlikely to share a word 5-gram with text from another seed."""
    rng = random.Random(seed)
    words = [
        f"w{int(rng.paretovariate(0.25)) % 5000}{rng.choice('abcde')}"
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, n_words, words_per_line)
    )


def words_of(
    text: str | None, lower: bool = True, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER) if lower else text or "")


def documents(
    spark: SparkSession, rows: Iterable[Sequence], *extra_cols: str
) -> DataFrame:
    """Create a two-partition (doc_id, text) DataFrame, with each extra column set to its own name."""
    return with_extra_columns(
        create_local_frame(spark, rows, "doc_id long, text string").coalesce(2),
        *extra_cols,
    )


def with_extra_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in extra_cols))


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        Path(data_dir) / f"{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def run_reference_query(data_dir: str, query_name: str, **tables: pa.Table) -> pa.Table:
    """Run the named DuckDB reference query against the documents in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        for table_name, arrow_table in tables.items():
            connection.register(table_name, arrow_table)
        return connection.sql(statements.build_statement(query_name)).to_arrow_table()
