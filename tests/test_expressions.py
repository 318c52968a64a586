"""Tests that compare column functions with Python reference results."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from sonolake.functions import audio
from sonolake.functions.numbers import (
    accuracy_percent,
    approx_count_distinct,
    format_plain_decimal,
)
from tests.brute_force import format_decimal, mel_power
from tests.support import collect_tuples


def test_formats_offsets_as_shortest_plain_decimal(spark):
    rng = np.random.default_rng(0)
    offsets = [0.0, -0.0, 4.0, -1.5, 0.0005, 0.002, 1e-12, 12345678.5, 1e15, 0.1 + 0.2]
    offsets += [round(rng.uniform(0, 20_000), n % 17) for n in range(5000)]
    formatted_df = spark.createDataFrame(pa.table({"x": offsets})).select(
        "x", format_plain_decimal("x")
    )
    assert all(
        text == format_decimal(offset) for offset, text in collect_tuples(formatted_df)
    )


def test_accuracy_rounds_exact_value_half_to_even(spark):
    counts_df = spark.range(4001).selectExpr(
        "id AS wrong", "explode(array(7, 800, 4000)) AS total"
    )
    for wrong, total, accuracy in collect_tuples(
        counts_df.select("*", accuracy_percent("wrong", "total"))
    ):
        assert accuracy == round(100 - wrong / total * 100, 2)


def test_approx_count_distinct_ignores_duplicates_and_order(spark):
    values_df = spark.range(300_000).selectExpr("double(id) AS x")
    shuffled_df = (
        values_df.union(values_df)
        .union(spark.sql("SELECT double('-0.0')"))
        .repartition(5)
    )
    estimates = {
        df.agg(approx_count_distinct("x")).first()[0] for df in (values_df, shuffled_df)
    }
    assert len(estimates) == 1 and abs(estimates.pop() / 300_000 - 1) < 0.05


def concat_samples(df) -> dict[str, list[float]]:
    signals = {}
    for path, _, samples in sorted(
        collect_tuples(df.select("path", "ix", audio.samples("audio")))
    ):
        signals.setdefault(path, []).extend(samples)
    return signals
