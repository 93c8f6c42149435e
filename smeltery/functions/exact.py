"""Decimal arithmetic on DOUBLE columns.

Monetary and energy values arrive as doubles. Floating-point sums depend on row order, so a total
near a half cent can round differently between runs. These expressions cast each double to its
printed decimal value, compute in decimal, round at most once and return a double. They use a
scale of 18, which preserves every digit of any double of 0.01 or more.

Arguments and results are SQL expression strings, usable in both DataFrames and persisted views.
"""

from __future__ import annotations

# Multiples of this step sum exactly as doubles, for totals up to at least 1e25.
_COARSE_STEP = f"{2**33}D"


class AmountExpr(str):
    """A DOUBLE SQL expression that carries its exact ``decimal`` expression for chained operations.

    Falls back to ``fallback`` only on decimal overflow, so that a single out-of-range amount
    cannot fail a streaming query.
    """

    decimal: str

    def __new__(cls, decimal: str, fallback: str) -> AmountExpr:
        amount = super().__new__(cls, f"coalesce(double({decimal}), {fallback})")
        amount.decimal = decimal
        return amount


def _to_decimal(value: str, precision: int = 37, scale: int = 18) -> str:
    source = value.decimal if isinstance(value, AmountExpr) else value
    return f"try_cast({source} AS DECIMAL({precision}, {scale}))"


def _integer_part(value: str) -> str:
    return _to_decimal(f"try_cast({value} AS BIGINT)", 19, 0)


def round_to_cents(value: str) -> str:
    """Round ``value`` to two decimal places, with ties away from zero (HALF_UP)."""
    if isinstance(value, AmountExpr):
        return AmountExpr(f"round({value.decimal}, 2)", f"round({value}, 2)")
    return f"round({value}, 2)"


def total(value: str) -> AmountExpr:
    """Aggregate: return the sum of the non-null values, independent of row order.

    Each value is split into a multiple of ``_COARSE_STEP`` and a decimal remainder; both sum exactly.
    """
    remainder = f"({value}) % {_COARSE_STEP}"
    coarse_part = f"({value}) - {remainder}"
    remainder_sum = f"sum(coalesce({_to_decimal(value)} - {_integer_part(coarse_part)}, {_to_decimal(remainder)}))"
    return AmountExpr(
        f"{_to_decimal(remainder_sum)} + {_integer_part(f'sum({coarse_part})')}",
        f"double({remainder_sum}) + sum({coarse_part})",
    )


def mean(value: str) -> str:
    """Aggregate: return the unrounded mean of the non-null values."""
    return f"try_divide({total(value)}, count({value}))"


def rounded_sum(value: str) -> str:
    """Aggregate: return the sum of the non-null values, rounded to two decimal places."""
    return round_to_cents(total(value))


def rounded_mean(value: str) -> str:
    """Aggregate: return the mean of the non-null values, rounded to two decimal places."""
    return rounded_ratio(total(value), f"count({value})")


def rounded_ratio(amount: str, divisor: str) -> str:
    """Return ``amount / divisor`` to two decimal places, or null if ``divisor`` is zero.

    ``divisor`` must be a count or an amount with at most two decimal places.
    """
    return _rounded_quotient(amount, divisor, 1)


def rounded_percent(part: str, whole: str) -> str:
    """Return ``100 * part / whole`` to two decimal places, or null if ``whole`` is zero.

    ``whole`` must be a count or an amount with at most two decimal places.
    """
    return _rounded_quotient(part, whole, 100)


def _rounded_quotient(amount: str, divisor: str, factor: int) -> str:
    """Truncate the scaled quotient to thousandths, then round it to two decimal places.

    Falls back to double arithmetic from 1e15 up, where a double cannot represent cents.
    """
    quotient = f"{factor} * try_divide(double({amount}), double({divisor}))"
    thousandths = f"{_to_decimal(amount)} div ({_to_decimal(divisor, 22, 2)} * {0.001 / factor:.5f})"
    rounded = (
        f"CASE WHEN abs({quotient}) < 1e15 THEN round(({thousandths}) * 0.001, 2) END"
    )
    return f"coalesce(double({rounded}), round({quotient}, 2))"


def multiply_by_price(quantity: str, price: str) -> AmountExpr:
    """Multiply a count, or an amount with at most two decimal places, by a price.

    The integer and fractional parts of the price are multiplied separately to avoid precision loss.
    """
    factor = _to_decimal(quantity, 17, 2)
    fraction = f"{_to_decimal(price)} - {_integer_part(price)}"
    products = (
        _to_decimal(f"{factor} * {_integer_part(price)}", 37, 20),
        f"{factor} * {_to_decimal(fraction, 19)}",
    )
    return AmountExpr(" + ".join(products), f"({quantity}) * ({price})")


def add_amounts(left: str, right: str) -> AmountExpr:
    """Return the sum of two amounts, or null if either is null."""
    return AmountExpr(
        f"{_to_decimal(left)} + {_to_decimal(right)}", f"({left}) + ({right})"
    )


def subtract_amounts(left: str, right: str) -> AmountExpr:
    """Return the difference of two amounts, or null if either is null."""
    return AmountExpr(
        f"{_to_decimal(left)} - {_to_decimal(right)}", f"({left}) - ({right})"
    )
