"""Type inference and casting for CSV columns that were read as strings."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, posexplode, replace, when

from smeltery.functions.text import quote_name
from smeltery.functions.times import parse_iso_time

# Unlike a double, this represents every bigint exactly while still allowing fractions.
_WIDE_DECIMAL = "decimal(38,18)"

_INTEGER_PATTERN = r"[+-]?\d++"
_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
# Inferable types, narrowest first, and the pattern that a value of each must match.
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _NUMBER_PATTERN,
    "boolean": r"(?i:true|false)",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp": r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?",
}
_NUMERIC_TYPES = ("int", "bigint", "double")
INTEGER_TYPES = ("int", "bigint")


def count_observed_types(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, Counter[str]]:
    """Count each string column's values by narrowest matching type, omitting all-null columns."""
    if not columns:
        return {}
    observed_type = lit("string")
    for dtype in reversed(_TYPE_PATTERNS):
        observed_type = when(
            try_cast_text(col("value"), dtype).isNotNull(), dtype
        ).otherwise(observed_type)
    values_df = df.select(
        posexplode(array(*map(quote_name, columns))).alias("column", "value")
    )
    type_counts = defaultdict(Counter)
    for position, dtype, count in (
        values_df.dropna().groupBy("column", observed_type).count().collect()
    ):
        type_counts[columns[position]][dtype] = count
    return type_counts


def infer_type(type_counts: Counter[str]) -> str:
    """Return the most common type if it covers at least half of the values, otherwise string.

    Numeric types count together, as the widest one observed. An occasional ``NA`` in a numeric
    column is therefore an invalid value and does not make the whole column a string.
    """
    numeric_types = [dtype for dtype in _NUMERIC_TYPES if type_counts[dtype]]
    candidates = Counter(
        {numeric_types[-1]: sum(map(type_counts.get, numeric_types))}
        if numeric_types
        else {}
    )
    candidates.update(
        {
            dtype: type_counts[dtype]
            for dtype in _TYPE_PATTERNS
            if dtype not in _NUMERIC_TYPES
        }
    )
    [(dominant_type, count)] = candidates.most_common(1)
    return dominant_type if 2 * count >= type_counts.total() else "string"


def widen_type(stored_type: str, type_counts: Counter[str]) -> str:
    """Widen ``stored_type`` to fit newly observed numbers while keeping existing files readable."""
    if stored_type == "int":
        return (
            "double"
            if type_counts["double"]
            else "bigint" if type_counts["bigint"] else stored_type
        )
    return (
        _WIDE_DECIMAL
        if stored_type == "bigint" and type_counts["double"]
        else stored_type
    )


def try_cast_text(text: Column, target_type: str) -> Column:
    """Cast ``text`` to ``target_type``, or to null if invalid. Timestamps default to UTC."""
    if target_type == "timestamp":
        return parse_iso_time(replace(text, lit(" "), lit("T")))
    # A plain cast would accept "12F" as 12 and "y" as true, and truncate timestamps to dates.
    pattern = (
        _NUMBER_PATTERN
        if target_type == _WIDE_DECIMAL
        else _TYPE_PATTERNS.get(target_type)
    )
    value = text.try_cast(target_type)
    return when(text.rlike(rf"\A{pattern}\z"), value) if pattern else value


def try_cast_lossless(value: Column, stored_type: str, target_type: str) -> Column:
    """Cast from an inferred type to ``target_type``, or to null if the cast would be lossy."""
    if stored_type == target_type:
        return value
    if (
        stored_type not in (*_NUMERIC_TYPES, _WIDE_DECIMAL)
        or target_type not in _NUMERIC_TYPES
    ):
        return try_cast_text(value.cast("string"), target_type)
    cast_value = value.try_cast(target_type)
    return (
        when(cast_value == value, cast_value)
        if target_type in INTEGER_TYPES
        else cast_value
    )
