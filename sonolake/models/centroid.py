"""Nearest-centroid baseline classifier that needs no training loop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonolake.functions.mel import BAND_EDGES_HZ


def fit_centroids(features: DataFrame) -> DataFrame:
    """Compute the class ``centroids`` for each iteration.

    ``n_bands`` counts the bands that peak below the Nyquist frequency of all its examples.
    """
    peaks = ", ".join(f"{peak}D" for peak in BAND_EDGES_HZ[1:-1])
    # Sums of whole numbers do not depend on row order, so identical classes tie exactly.
    mean = "avg(rint(level * 1e8)) / 1e8"
    min_sample_rate = F.expr("min(sample_rate) AS sample_rate")
    return (
        features.selectExpr("*", "posexplode(levels) AS (band, level)")
        .groupBy("iteration_id", "class_id", "band")
        .agg(F.expr(f"{mean} AS mean"), min_sample_rate)
        .groupBy("iteration_id", "class_id")
        .agg(
            F.expr("sort_array(collect_list((band, mean))).mean AS center"),
            min_sample_rate,
        )
        .groupBy("iteration_id")
        .agg(F.expr("collect_list((class_id, center)) AS centroids"), min_sample_rate)
        .selectExpr(
            "iteration_id",
            "centroids",
            f"size(filter(array({peaks}), peak -> peak < sample_rate / 2)) AS n_bands",
        )
    )


def with_nearest_class(features: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add ``came_out_id``, the class of the nearest centroid; ties go to the smallest id."""
    diffs = "zip_with(slice(levels, 1, n_bands), slice(c.center, 1, n_bands), (x, y) -> x - y)"
    distance = f"aggregate({diffs}, 0D, (total, gap) -> total + gap * gap)"
    nearest = f"array_min(transform(centroids, c -> ({distance} AS distance, c.class_id AS id)))"
    return features.join(centroids, "iteration_id").selectExpr(
        "*", f"{nearest}.id AS came_out_id"
    )
