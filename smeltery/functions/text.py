"""Column expressions for parsing and formatting strings."""

from __future__ import annotations

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    length,
    lit,
    lower,
    overlay,
    regexp_extract_all,
    regexp_replace,
    repeat,
    rpad,
    substring_index,
    transform,
    when,
)

WORD_PATTERN = r"\p{javaLetterOrDigit}++"


def quote_name(name: str) -> str:
    """Backtick-quote a column name so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def words(text: Column) -> Column:
    """Tokenize ``text`` into lowercase runs of Unicode letters and digits; empty array for null."""
    tokens = regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)
    return transform(tokens, lower)


def fill_template(template: str, **values: Column) -> Column:
    """Fill ``{name}`` placeholders from string columns. Returns null if any of them is null."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name:
            parts.append(values[name])
    return concat(*parts)


def format_plain_decimal(number: Column) -> Column:
    """Format a double in its shortest form, with at least one decimal place and no exponent."""
    text = number.cast("string")
    # Before version 19, Java prints some large numbers with more digits than they need.
    candidates = [format_string(f"%.{precision}E", number) for precision in (14, 15)]
    scientific = coalesce(
        *(when(c.try_cast("double") == number, c) for c in candidates), text
    )
    digits = regexp_replace(scientific, r"0*E.*|[-.]", "")
    point_position = substring_index(scientific, "E", -1).try_cast("int") + 1
    zero = lit("0")
    plain_notation = (
        when(
            point_position <= 0,
            concat(lit("0."), repeat(zero, -point_position), digits),
        )
        .when(
            point_position >= length(digits),
            concat(rpad(digits, point_position, zero), lit(".0")),
        )
        .otherwise(overlay(digits, lit("."), point_position + 1, 0))
    )
    sign = when(number < 0, "-").otherwise("")
    return when(text.contains("E"), concat(sign, plain_notation)).otherwise(text)


def tier(
    value: Column, thresholds: Mapping[str, float], default: str, *, inclusive: bool
) -> Column:
    """Return the label of the highest threshold ``value`` passes, or ``default`` (also for null)."""
    label = lit(default)
    for name, threshold in sorted(thresholds.items(), key=lambda item: item[1]):
        label = when(
            value >= threshold if inclusive else value > threshold, name
        ).otherwise(label)
    return label
