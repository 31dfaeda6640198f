"""Table-wide column operators, usable with ``DataFrame.transform``.

Each builds a single projection, so a table of any width costs one
``Project`` node instead of one per column.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from crmlake.functions.parsing import (
    parse_date,
    parse_double,
    parse_flag,
    parse_float,
    parse_int,
    parse_long,
    parse_timestamp,
)

INGESTION_COLUMNS = ("ingestionyear", "ingestionmonth", "ingestionday")

_NESTED = (ArrayType, MapType, StructType)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Apply renames in order, skipping names that are absent.

    Renames are sequential: renaming a to b and then b to c leaves c.
    """
    for source, target in mapping.items():
        df = df.withColumnRenamed(source, target)
    return df


def drop_ingestion_columns(df: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """Remove the load-date columns (and any helper columns given)."""
    return df.drop(*INGESTION_COLUMNS, *extra)


def clean_table(df: DataFrame, upper: Iterable[str] = ()) -> DataFrame:
    """Trim every atomic column as text and upper-case the listed ones.

    Numbers and times become their text form, as trimming is a string
    operation; nested columns pass through untouched.
    """
    upper_set = {c.lower() for c in upper}
    out = []
    for field in df.schema.fields:
        column = F.col(f"`{field.name}`")
        if isinstance(field.dataType, _NESTED):
            out.append(column)
            continue
        text = F.trim(column.cast("string"))
        if field.name.lower() in upper_set:
            text = F.upper(text)
        out.append(text.alias(field.name))
    return df.select(*out)


# Cast order of convert_types: a column listed twice is parsed twice, in this order.
_CAST_ORDER = (
    ("timestamp", parse_timestamp),
    ("integer", parse_int),
    ("long", parse_long),
    ("boolean", parse_flag),
    ("double", parse_double),
    ("float", parse_float),
    ("date", parse_date),
)


def convert_types(
    df: DataFrame,
    integer: Iterable[str] = (),
    long: Iterable[str] = (),
    timestamp: Iterable[str] = (),
    boolean: Iterable[str] = (),
    double: Iterable[str] = (),
    float: Iterable[str] = (),
    date: Iterable[str] = (),
) -> DataFrame:
    """Parse listed text columns into typed ones; Spark merges the steps into a single projection."""
    lists = {
        "integer": integer,
        "long": long,
        "timestamp": timestamp,
        "boolean": boolean,
        "double": double,
        "float": float,
        "date": date,
    }
    for kind, parser in _CAST_ORDER:
        df = df.withColumns({name: parser(name) for name in lists[kind]})
    return df
