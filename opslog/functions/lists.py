"""List columns in their four encodings: arrays, JSON, Python literals, comma text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_list(col: Column) -> Column:
    """Text to array<string>.

    Null or blank -> []; text starting with '[' is a JSON or Python-literal
    list (single or double quotes; null when it does not parse); any other
    text is split on ',' with items trimmed of spaces and empties dropped.
    """
    trimmed = F.trim(col)
    escaped = F.regexp_replace(trimmed, r"\\x([0-9a-fA-F]{2})", r"\\u00$1")
    parsed = F.from_json(F.when(F.endswith(trimmed, F.lit("]")), escaped), "array<string>", {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})
    split_items = F.filter(F.transform(F.split(col, ","), lambda x: F.trim(x)), lambda x: x != "")
    return (F.when(col.isNull() | (trimmed == ""), F.array().cast("array<string>"))
            .when(F.startswith(trimmed, F.lit("[")), parsed)
            .otherwise(split_items))


def encode_json(col: Column) -> Column:
    return F.to_json(col)


def encode_joined(col: Column, sep: str = ", ") -> Column:
    return F.array_join(col, sep)
