"""Mix sources to target weights using weighted fair queueing (Demers et al., SIGCOMM 1989).

Each source queues its documents in shuffled order, once per epoch. A document's virtual finish
time is its source's cumulative word count, including that document, divided by the source's weight.
The queues are merged by finish time and truncated at the budget. As a result, the target proportions
hold throughout the mix, and an exhausted source's shortfall is redistributed to the others by weight.

Only DataFrame functions are used, the queues carry no text, and no source is summed in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonolake.llm.frames import (
    deduplicate_by_key,
    with_running_totals,
    unused_column_name,
)
from sonolake.operators.scale import materialize_with_metrics, materialize_with_size

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class Mix(NamedTuple):
    """Per-document sampling counts and the training schedule of a data mix.

    Attributes:
        documents: One row per input row: ``doc_id``, ``source``, ``size`` (word count), the source's
            ``source_size`` and ``target``, ``copies``, ``taken`` (words sampled) and ``row_key``.
        schedule: One row per sampled copy: ``start`` (word offset), ``doc_id``, ``source``,
            ``epoch``, ``size`` and ``finish``.
    """

    documents: DataFrame
    schedule: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Column,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> Mix:
    """Sample whole documents up to ``budget_share`` of all words, each at most ``max_epochs`` times.

    ``weights`` is a mapping from source to weight, or an expression over ``source``,
    ``source_size`` and ``source_rank`` (0-based, in code point order, nulls last). Sources without
    a positive weight are not sampled. Each source ends up within about one document of its
    ``target``. The result is deterministic.

    Null is treated as a regular source. Null or empty texts have size 0 and are not sampled, and
    long texts are counted in full. Every row is a separate document, even if it is a duplicate or
    has a null id. Ties in finish time are broken by source rank. Other columns are ignored, and
    empty input returns empty DataFrames.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "The budget must not be negative, and there must be an epoch at least"
        )
    doc_sizes, metrics = materialize_with_metrics(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            _row_key(id_col, text_col, source_col).alias("row_key"),
            F.col(source_col).cast("string").alias("source"),
            F.zeroifnull(F.regexp_count(text_col, F.lit(WORD_PATTERN)))
            .cast("long")
            .alias("size"),
        ),
        words="zeroifnull(sum(size))",
    )
    budget = metrics["words"] * budget_share
    source_order = F.col("source").asc_nulls_last()
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = with_running_totals(
        sources, [source_order], nth=F.lit(1), source_end=F.col("source_size")
    )
    sources = sources.withColumn("source_rank", F.col("nth") - 1)
    sources = materialize_with_size(
        sources.withColumn("weight", _source_weight(weights))
    )
    words_per_weight = _solve_words_per_weight(sources.rows, budget, max_epochs)
    target = F.least(
        F.col("weight") * words_per_weight, F.col("source_size") * max_epochs
    )
    source_lookup = sources.for_join.withColumn("target", target).withColumnRenamed(
        "source", "name"
    )

    doc_epochs = doc_sizes.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    )
    queue_order = [
        source_order,
        "epoch",
        F.xxhash64("row_key", "epoch", F.lit(seed)),
        "row",
    ]
    queued = with_running_totals(doc_epochs, queue_order, queued=F.col("size"))
    source_cumsum_sql = f"queued - {max_epochs} * (source_end - source_size)"
    finish_times = queued.join(source_lookup, F.expr("source <=> name")).selectExpr(
        *doc_epochs.columns,
        "source_rank",
        "source_size",
        "target",
        "if(weight > 0, size, 0) AS offered",
        f"try_divide({source_cumsum_sql}, weight) AS finish",
    )
    merged = with_running_totals(
        finish_times, ["finish", "source_rank", "row"], stop=F.col("offered")
    )
    is_sampled = (F.col("offered") > 0) & (F.col("stop") <= budget)
    documents = (
        merged.groupBy("row", "row_key", "source", "size", "source_size", "target")
        .agg(F.count_if(is_sampled).alias("copies"))
        .selectExpr("row_key.id AS doc_id", "* EXCEPT (row)", "copies * size AS taken")
    )
    schedule = merged.filter(is_sampled).selectExpr(
        "stop - size AS start",
        "row_key.id AS doc_id",
        "source",
        "epoch",
        "size",
        "finish",
    )
    return Mix(documents, schedule)


def apply_mix(
    docs: DataFrame,
    mix: Mix,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each row of ``docs``, with all its columns, as many times as ``mix`` samples it.

    Rows with the same id, source and text are indistinguishable, so one is used for all their copies.
    """
    plan_agg = F.expr(
        "struct(int(sum(copies)) AS copies, count(*) > 1 AS repeats) AS plan"
    )
    copy_counts = materialize_with_size(
        mix.documents.groupBy("row_key").agg(plan_agg).filter("plan.copies > 0")
    )
    plan_col = unused_column_name(docs)
    join_key = _row_key(id_col, text_col, source_col)
    joined = docs.join(
        copy_counts.for_join.toDF(f"{plan_col}key", plan_col),
        join_key == F.col(f"{plan_col}key"),
    )
    unique_rows = joined.filter(f"NOT {plan_col}.repeats")
    if not copy_counts.rows.filter("plan.repeats").isEmpty():
        unique_rows = unique_rows.union(
            deduplicate_by_key(joined.filter(f"{plan_col}.repeats"), f"{plan_col}key")
        )
    copies = F.explode(F.array_repeat(F.lit(0), F.col(plan_col)["copies"]))
    return unique_rows.withColumn(plan_col, copies).drop(plan_col, f"{plan_col}key")


def _row_key(id_col: str, text_col: str, source_col: str) -> Column:
    """Build a key that distinguishes rows with the same id by content hash, not by full text."""
    content_hash = F.xxhash64(F.isnull(source_col), source_col, text_col)
    return F.struct(F.col(id_col).alias("id"), content_hash.alias("content"))


def _source_weight(weights: Mapping[str | None, float] | Column) -> Column:
    if isinstance(weights, Mapping):
        case_expr = F.when(F.lit(False), 0.0)
        for source, weight in weights.items():
            case_expr = case_expr.when(F.col("source").eqNullSafe(source), weight)
        weights = case_expr
    return F.greatest(F.nanvl(weights.cast("double"), F.lit(0.0)), F.lit(0.0))


def _solve_words_per_weight(
    sources: DataFrame, budget: float, max_epochs: int
) -> float:
    """Compute the words per unit of weight allocated to each source that is not exhausted.

    Uses water-filling: the unused share of exhausted sources raises the level until it converges.
    """
    level = 0.0
    capacity = F.col("source_size") * max_epochs
    while True:
        is_exhausted = capacity <= F.col("weight") * level
        exhausted_words, active_weight = (
            sources.filter("weight > 0")
            .agg(
                F.sum(F.when(is_exhausted, capacity)),
                F.sum(F.when(~is_exhausted, F.col("weight"))),
            )
            .first()
        )
        if (
            not active_weight
            or (next_level := (budget - (exhausted_words or 0)) / active_weight)
            <= level
        ):
            return level
        level = next_level
