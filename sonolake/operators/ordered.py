"""Order-dependent operators that tolerate heavily skewed keys.

A plain window function sorts all rows for a key in one task. These operators split each key's
rows into range buckets and sort each bucket separately. State is passed between buckets as a
summary row, or by replicating the rows near a bucket boundary.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sonolake.operators.scale import materialize_with_metrics

# Width of a time bucket: the span of a recording that a single task sorts.
BUCKET_SECS = 1200
# Limits for a single task's sort: this many rows, or the boundary rows of this many buckets.
ROWS_PER_SORT = 2_000_000
WIDENING = 1000


def get_bucket_start(seconds_sql: str, bucket_secs: float = BUCKET_SECS) -> Column:
    """Return the start of the time bucket that contains an offset into a recording."""
    return F.expr(f"floor(({seconds_sql}) / {bucket_secs}D) * {bucket_secs}D")


def with_sequence_columns(
    rows: DataFrame, key: str, time_col: str, tiebreak_col: str, value: str
) -> DataFrame:
    """Number each key's rows by timestamp ``time_col`` and ``tiebreak_col``; neither may be null.

    Adds ``seq`` (1-based), ``previous`` (the preceding row's ``value``), ``greatest_before``
    (the maximum ``value`` over all preceding rows) and ``greatest`` (the maximum for the key).
    """
    rows = rows.withColumn("day", F.to_date(time_col))
    prior_days_window = _preceding_rows_window([key], "day")
    intraday_window = _preceding_rows_window([key, "day"], time_col, tiebreak_col)
    daily_state = (
        rows.groupBy(key, "day")
        .agg(
            F.count("*").alias("n"),
            F.max_by(value, F.struct(time_col, tiebreak_col)).alias("last"),
            F.max(value).alias("top"),
        )
        .select(
            key,
            "day",
            F.zeroifnull(F.sum("n").over(prior_days_window)).alias("seq"),
            F.last("last").over(prior_days_window).alias("previous"),
            F.max("top").over(prior_days_window).alias("greatest_before"),
            F.max("top").over(Window.partitionBy(key)).alias("greatest"),
        )
    )
    sequence_cols = {
        "seq": F.col("seq") + F.count("*").over(intraday_window) + 1,
        "previous": F.coalesce(F.last(value).over(intraday_window), "previous"),
        "greatest_before": F.greatest(
            F.max(value).over(intraday_window), "greatest_before"
        ),
    }
    return rows.join(daily_state, [key, "day"]).withColumns(sequence_cols).drop("day")


def with_earliest_open_start(
    probes: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    lookahead_secs: float,
    kind: Sequence[str] = (),
) -> DataFrame:
    """Add ``opens``: the earliest ``start`` of the key's intervals ending after a probe's ``time``.

    A probe falls within an interval if ``opens <= time``, and a range starting at the probe
    overlaps one if ``opens`` is before the range's end. This replaces a range join with a running
    minimum over the union of both inputs in descending time order, so no row pairs are generated.

    Args:
        lookahead_secs: Intervals ending more than this long after a probe can be ignored for it.
        kind: If set, also add ``own_opens``, using only intervals that match on these columns.
    """
    margin = 2.0 * math.ceil(lookahead_secs + 1)
    buckets = [
        get_bucket_start(time_sql, max(margin, BUCKET_SECS))
        for time_sql in ("time", f"time - {margin}D")
    ]
    interval_ends = (
        intervals.groupBy(*keys, *kind, F.col("end").alias("time"))
        .agg(F.min("start").alias("start"))
        .withColumn("bucket", F.explode(F.array_distinct(F.array(buckets))))
    )
    bucketed_probes = probes.withColumns(
        {"bucket": buckets[0], "is_probe": F.lit(True)}
    )
    extra_keys_by_col = {"opens": [], "own_opens": kind} if kind else {"opens": []}
    # Probes sort first on ties, which excludes intervals that end exactly at the probe's time.
    descending_order = F.desc("time"), F.desc("is_probe")
    earliest_start_cols = {
        name: F.min("start").over(
            _preceding_rows_window([*keys, "bucket", *extra_keys], *descending_order)
        )
        for name, extra_keys in extra_keys_by_col.items()
    }
    return (
        bucketed_probes.unionByName(interval_ends, allowMissingColumns=True)
        .withColumns(earliest_start_cols)
        .filter("is_probe")
        .select(*probes.columns, *earliest_start_cols)
    )


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], bucket_secs: float = BUCKET_SECS
) -> DataFrame:
    """Merge adjacent or overlapping (``start``, ``end``) intervals for each key.

    Merging sums ``n`` and keeps the maximum ``peak``. Intervals are first merged within buckets.
    Only those that cross a bucket boundary, or might touch one that does, are merged again: across
    the whole key if there are guaranteed to be few, otherwise recursively with much wider buckets.
    """
    bucketed = intervals.withColumn("bucket", get_bucket_start("start", bucket_secs))
    merged, metrics = materialize_with_metrics(
        _merge_intervals_by_key(bucketed, [*keys, "bucket"]),
        n_runs="count(*)",
        extent="max(bucket) - min(bucket)",
        overhang=f"max(end - (bucket + {bucket_secs}D))",
    )
    crosses_boundary = get_bucket_start("end", bucket_secs) > F.col("bucket")
    near_boundary = crosses_boundary | (F.expr("start - bucket") <= metrics["overhang"])
    if metrics["n_runs"] > ROWS_PER_SORT and metrics["extent"] > bucket_secs * WIDENING:
        boundary_merged = merge_intervals(
            merged.filter(near_boundary), keys, bucket_secs * WIDENING
        )
    else:
        boundary_merged = _merge_intervals_by_key(merged.filter(near_boundary), keys)
    return merged.filter(~near_boundary).drop("bucket").unionByName(boundary_merged)


def _merge_intervals_by_key(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    group_start = F.expr("CASE WHEN reach IS NULL OR start > reach THEN start END")
    return (
        intervals.withColumn(
            "reach", F.max("end").over(_preceding_rows_window(keys, "start"))
        )
        .withColumn("start", F.max(group_start).over(running_window))
        .groupBy(*keys, "start")
        .agg(
            F.expr("max(end) AS end"),
            F.expr("sum(n) AS n"),
            F.expr("max(peak) AS peak"),
        )
    )


def _preceding_rows_window(keys: Sequence[str], *order: Column | str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
