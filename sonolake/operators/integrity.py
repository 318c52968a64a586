"""Referential integrity checks for the label tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonolake.runtime import create_literal_df


class ForeignKey(NamedTuple):
    """A foreign key column and the column it references. ``zero_is_null`` treats 0 as null."""

    table_name: str
    column_name: str
    target_table: str
    target_column: str = "id"
    zero_is_null: bool = False


FOREIGN_KEYS = (
    ForeignKey("monitoring_stations", "project_id", "projects"),
    ForeignKey("equipment", "station_id", "monitoring_stations"),
    ForeignKey("audio_files", "sn", "equipment", "serial_number"),
    ForeignKey("labeled_clips", "file_name", "audio_files", "name"),
    ForeignKey("labeled_clips", "label_id", "sound_labels"),
    ForeignKey("labeled_clips", "sub_label_id", "sound_labels"),
    ForeignKey("labeled_clips", "user_id", "annotators"),
    ForeignKey("ml_models", "project_id", "projects"),
    ForeignKey("model_iterations", "model_id", "ml_models"),
    ForeignKey("model_labels", "iteration_id", "model_iterations"),
    ForeignKey("model_labels", "label_id", "sound_labels"),
    ForeignKey("model_labels", "combine_with_id", "sound_labels", zero_is_null=True),
)


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the total rows, null values and dangling references for each foreign key.

    Instead of one join per key, each table is scanned once for its referencing and referenced
    values, and a single aggregation matches them. Hot keys are pre-aggregated before the shuffle.
    """
    key_values = reduce(
        DataFrame.union, (_unpivot_key_columns(df, name) for name, df in tables.items())
    )
    counts = (
        key_values.groupBy("key", "value")
        .agg(
            F.expr("count_if(NOT is_target) AS uses"),
            F.expr("any(is_target) AS is_known"),
        )
        .groupBy("key")
        .agg(
            F.expr("sum(uses) AS n_rows"),
            F.expr("sum(uses) FILTER (WHERE value IS NULL) AS n_null"),
            F.expr(
                "sum(uses) FILTER (WHERE value IS NOT NULL AND NOT is_known) AS n_dangling"
            ),
        )
    )
    foreign_keys = create_literal_df(
        key_values.sparkSession,
        ({"key": index, **key._asdict()} for index, key in enumerate(FOREIGN_KEYS)),
        "key int, table_name string, column_name string",
    )
    return foreign_keys.join(counts, "key", "left").drop("key").fillna(0)


def _unpivot_key_columns(df: DataFrame, table_name: str) -> DataFrame:
    entries = []
    for index, key in enumerate(FOREIGN_KEYS):
        if key.table_name == table_name:
            value_sql = (
                f"nullifzero({key.column_name})"
                if key.zero_is_null
                else key.column_name
            )
            entries.append(f"{index}, string({value_sql}), false")
        if key.target_table == table_name:
            entries.append(f"{index}, string({key.target_column}), true")
    stack_sql = (
        f"stack({len(entries)}, {', '.join(entries)}) AS (key, value, is_target)"
    )
    return df.selectExpr(stack_sql)
