"""Expressions for parsing text files in the file store."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(content: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(F.call_function("string", content))


def expand_struct_once(struct: Column) -> Column:
    """Expand an expensive struct into columns in a ``select``, evaluating it only once.

    Spark inlines a column's expression into every filter on it, but does not inline generators.
    """
    return F.inline(F.array(struct))


def parse_json_strict(text: Column, schema: str) -> Column:
    """Parse JSON into two columns: a ``value`` of type ``schema`` and a ``complete`` flag.

    On its own, ``from_json`` ignores text after the first value and accepts a single object as an
    array. Wrapping the text in an object prevents both. Multiple values may still parse inside an
    object or inside an array, but only a single value parses in both. A field with the wrong type
    becomes null without affecting the others.
    """

    def parse_wrapped(prefix: str, suffix: str, fields: str) -> Column:
        wrapped = F.concat(
            F.lit('{"value":' + prefix), text, F.lit(suffix + ',"complete":true}')
        )
        return F.from_json(
            wrapped, f"{fields}complete boolean", {"allowSingleQuotes": "false"}
        )

    is_single_value = parse_wrapped("[", "]", "")["complete"]
    return expand_struct_once(
        F.when(is_single_value, parse_wrapped("", "", f"value {schema}, "))
    )
