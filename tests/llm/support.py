"""Synthetic text generators and reference implementations of the operators."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sonolake.llm import queries
from sonolake.runtime import create_literal_df
from tests.support import collect_tuples

# Column names that the operators use internally.
CLASHING_COLUMNS = """item size keys group bucket block cell part row row_key weight score component count
    component_id version start stop label_ gone plan epoch target lang_pred scope vector
    _ __""".split()
NO_BROADCAST_CONF = {
    "spark.sonolake.broadcast_bytes": "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
):
    column_names = StructType.fromDDL(schema).names
    return create_literal_df(
        spark, (dict(zip(column_names, row)) for row in rows), schema
    ).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("other") for name in CLASHING_COLUMNS})


def make_words(seed: object, n_words: int) -> list[str]:
    """Generate random words; different seeds are very unlikely to share a word sequence."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 9)))
        for _ in range(n_words)
    ]


def make_text(seed: object, n_words: int) -> str:
    return " ".join(make_words(seed, n_words))


def apply_random_edits(text: str, n_edits: int, seed: object) -> str:
    """Apply ``n_edits`` random word substitutions, deletions or insertions to ``text``."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(n_edits):
        idx = rng.randrange(len(words))
        words[idx : idx + 1] = rng.choice(
            [[], ["new"], [words[idx], f"n{rng.random()}"]]
        )
    return " ".join(words)


def whitespace_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def shingle_set(tokens: Sequence[str], shingle_size: int) -> set[tuple[str, ...]]:
    n_shingles = max(len(tokens) - shingle_size + 1, min(len(tokens), 1))
    return {tuple(tokens[start : start + shingle_size]) for start in range(n_shingles)}


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def read_table_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    return collect_tuples(
        pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    )


def run_plain_sql(folder: str, query_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings"):
            connection.from_arrow(
                pq.read_table(f"{folder}/{table_name}.parquet")
            ).create(table_name)
        return connection.sql(queries.get_reference_sql(query_name)).to_arrow_table()
