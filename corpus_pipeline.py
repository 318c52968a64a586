"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory, and processes
all of ``docs``. Every stage except the last returns rows of ``docs`` with the input columns
unchanged, regardless of their names. Empty input runs through all stages and yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sonolake.llm.decontamination import drop_contaminated, find_leaks
from sonolake.llm.jaccard_join import drop_near_duplicates
from sonolake.llm.mixing import mix_sources, apply_mix
from sonolake.llm.queries import (
    TOXICITY_THRESHOLD,
    cycling_weights,
    read_table,
    store_tokens,
)
from sonolake.llm.set_join import Similarity
from sonolake.llm.toxicity import drop_toxic, train_toxicity_model
from sonolake.operators.scale import stage
from sonolake.settings import CONF_PREFIX


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on the labelled documents.

    Each row is scored on its full text only, with null treated as empty. If there are no labels,
    no rows are dropped.
    """
    examples, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, train_toxicity_model(examples, labels), TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster and deduplicate rows by id.

    Rows with a null id, null text or no words are not considered near-duplicates of each other.
    """
    return drop_near_duplicates(docs, Similarity(shingle_words=5, threshold=0.8))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows for ids whose text contains a benchmark item. Null texts and ids are kept."""
    return drop_contaminated(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times to match the target source weights.

    The mix has the same word count as ``docs``. Null counts as its own source, and texts with no
    words are excluded.
    """
    return apply_mix(docs, mix_sources(docs, cycling_weights()))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Store token ids for every row, including duplicates, and return each row's store location.

    A null text produces only the end-of-text token. ``spark.sonolake.token_store`` sets the token
    store directory.
    """
    return store_tokens(docs, spark.conf.get(f"{CONF_PREFIX}token_store", None))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("token_ids", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
