"""Queries that run each operator with its production settings on the full tables in a directory."""

from __future__ import annotations

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sonolake.llm.decontamination import contamination_report, find_leaks
from sonolake.llm.embedding_dedup import embedding_components
from sonolake.llm.html_extraction import extract_main_text
from sonolake.llm.jaccard_join import jaccard_components
from sonolake.llm.language_id import identify_languages, train_language_model
from sonolake.llm.licenses import (
    find_license_notices,
    license_report,
    train_license_model,
)
from sonolake.llm.mixing import mix_sources
from sonolake.llm.paragraph_dedup import remove_repeated_passages
from sonolake.llm.set_join import Similarity
from sonolake.llm.token_store import read_token_store, write_token_store
from sonolake.llm.toxicity import score_toxicity, train_toxicity_model
from sonolake.operators.scale import create_scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
TOXICITY_THRESHOLD = 0.3


def get_reference_sql(query_name: str) -> str:
    """Load the DuckDB reference SQL used to validate a query. It is not written to scale."""
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the 25% of documents that are held out of classifier training for evaluation."""
    return F.expr("crc32(string(doc_id)) % 4 = 2")


def cycling_weights() -> Column:
    """Return the weights 1, 2, 3, 1, ... for sources ordered by name."""
    return F.col("source_rank") % 3 + 1


def store_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``docs`` to a token store and read back their offsets, lengths and token id checksums.

    If ``folder`` is omitted, the store is kept in the shared scratch directory until the application
    ends. The tokenizer is loaded from the directory in the ``TOKENIZER_DIR`` environment variable.
    """
    folder = folder or create_scratch_folder(docs.sparkSession, "tokens")
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_token_store(docs, folder, tokenizer_path, END_OF_DOCUMENT_ID)
    stored_docs = read_token_store(docs.sparkSession, folder, packed=True)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's offset in the corpus-wide array of token ids."""
    return store_tokens(read_table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's connected component at Jaccard similarity 0.85 on 4-word shingles."""
    return jaccard_components(
        read_table(spark, tables_dir, "documents"), Similarity(4, 0.85)
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_table(spark, tables_dir, "documents")
    predictions = identify_languages(
        docs.select("doc_id", "text"), train_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect the license that each document declares."""
    docs = read_table(spark, tables_dir, "documents")
    return license_report(docs, find_license_notices(docs, train_license_model(docs)))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each vector's links and connected component at cosine similarity 0.98 within its label."""
    return embedding_components(read_table(spark, tables_dir, "embeddings"), 0.98)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized data mix."""
    mix = mix_sources(read_table(spark, tables_dir, "documents"), cycling_weights())
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training split of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_toxicity_model(
        docs, read_table(spark, tables_dir, "labels").filter(~is_held_out())
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(
        read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    )
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which one."""
    docs = read_table(spark, tables_dir, "documents")
    return contamination_report(
        docs, find_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove long passages that already appear in an earlier document."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents"))
