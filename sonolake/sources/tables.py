"""Validate and cast input tables against their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sonolake.schemas import schema_of

# Narrower types that can be upcast to the declared type without loss.
_NARROWER_TYPES = {"bigint": {"tinyint", "smallint", "int"}, "double": {"float"}}
# Probabilities are 32-bit floats, which databases commonly store in a double column.
_WIDER_TYPES = {"float": {"double"}}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Cast ``df`` to the declared schema of ``table_name``, dropping any extra columns."""
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    expected_types = {
        field.name: field.dataType.simpleString() for field in schema_of(table_name)
    }
    mismatches = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name)
        not in {dtype, *_NARROWER_TYPES.get(dtype, ()), *_WIDER_TYPES.get(dtype, ())}
    ]
    if mismatches:
        raise SchemaMismatch(f"{table_name}: {'; '.join(mismatches)}")
    return df.selectExpr(
        *(f"{name}::{dtype} AS {name}" for name, dtype in expected_types.items())
    )
