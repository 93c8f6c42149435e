import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import permutations

import pytest
from pyspark.sql.functions import array, col, expr, struct

from smeltery.functions import exact, text, times
from tests.support import create_df, records, utc


def evaluate(spark, schema, expression, *inputs):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    result_df = create_df(spark, schema, *rows).select(expression.alias("result"))
    return [row["result"] for row in records(result_df)]


def to_cents(number):
    return float(number.quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_total_is_exact_regardless_of_partitioning(spark):
    amounts_df = create_df(spark, "x DOUBLE", (0.1,), (0.2,), (None,), (1e9,), (-1e9,))
    for num_partitions in (1, 4):
        assert (
            amounts_df.repartition(num_partitions)
            .selectExpr(exact.total("x"))
            .first()[0]
            == 0.3
        )


@pytest.mark.parametrize("large", [1e15, 123456789012.34, 1e24])
def test_total_preserves_precision_across_mixed_magnitudes(spark, large):
    orderings = enumerate(permutations([large, 0.01, -large]))
    amounts_df = create_df(
        spark,
        "n INT, x DOUBLE",
        *((n, x) for n, ordering in orderings for x in ordering),
    )
    totals_df = amounts_df.coalesce(1).groupBy("n").agg(expr(exact.total("x")))
    assert [total for _, total in totals_df.collect()] == [0.01] * 6


def test_amounts_are_rounded_only_once(spark):
    below_midpoint_df = create_df(spark, "x DOUBLE", (2.6749999999999994,))
    product = exact.round_to_cents(exact.multiply_by_price("1", "max(x)"))
    expressions = exact.rounded_sum("x"), exact.rounded_mean("x"), product
    assert tuple(below_midpoint_df.selectExpr(*expressions).first()) == (
        2.67,
        2.67,
        2.67,
    )
    # The sum exceeds double precision; as a double it would round to 1002.675.
    amounts_df = below_midpoint_df.union(create_df(spark, "x DOUBLE", (1000.0,)))
    assert amounts_df.selectExpr(exact.rounded_sum("x")).first()[0] == 1002.67


def test_multiply_by_price_is_exact_for_large_factors(spark):
    pairs = [(3.0, 10000000.1), (1e11 + 1, 0.07), (-3.0, -0.1)]
    products = evaluate(
        spark, "q DOUBLE, p DOUBLE", expr(exact.multiply_by_price("q", "p")), *pairs
    )
    assert products == [30000000.3, 7000000000.07, 0.3]


def test_aggregates_handle_decimal_overflow(spark):
    amounts_df = create_df(spark, "x DOUBLE", (1e300,), (1.0,))
    result = amounts_df.selectExpr(
        exact.rounded_sum("x"), exact.rounded_mean("x")
    ).first()
    assert tuple(result) == (1e300, 5e299)


def test_aggregates_return_null_for_all_null_input(spark):
    aggregates = [exact.total("x"), exact.mean("x"), exact.rounded_mean("x")]
    assert set(
        create_df(spark, "x DOUBLE", (None,)).selectExpr(*aggregates).first()
    ) == {None}


def test_arithmetic_matches_python_decimal(spark):
    rng = random.Random(1)
    pairs = [
        (
            Decimal(rng.randint(-99_999, 99_999)) / 1000,
            Decimal(rng.choice([-8, 1, 2, 40, 3])),
        )
        for _ in range(2000)
    ]
    expected = [
        [to_cents(a / b), to_cents(100 * a / b), float(a * b), float(a - b)]
        for a, b in pairs
    ]
    expressions = [
        exact.rounded_ratio("a", "b"),
        exact.rounded_percent("a", "b"),
        exact.multiply_by_price("b", "a"),
        exact.subtract_amounts("a", "b"),
    ]
    inputs = [(float(a), float(b)) for a, b in pairs]
    results = evaluate(
        spark, "a DOUBLE, b DOUBLE", array(*map(expr, expressions)), *inputs
    )
    assert results == expected


def test_zero_or_null_divisor_returns_null(spark):
    for ratio_fn in (exact.rounded_ratio, exact.rounded_percent):
        assert evaluate(spark, "x DOUBLE", expr(ratio_fn("1", "x")), 0.0, None) == [
            None,
            None,
        ]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_timestamps_use_utc_regardless_of_session_time_zone(spark, settings, zone):
    settings("spark.sql.session.timeZone", zone)
    cases = {
        "2024-03-10T02:30:00": utc("2024-03-10T02:30:00"),
        " 2024-01-01T00:00:00.000001Z ": utc("2024-01-01T00:00:00.000001"),
        "1970-01-01T00:00:00+05:30": utc("1969-12-31T18:30:00"),
        "1969-12-31T23:59:59.5": utc("1969-12-31T23:59:59.5"),
        **dict.fromkeys(
            ["2024-02-30T00:00:00", "2024", "12:30", "2024-01-01T00:00:00 PST", None]
        ),
    }
    parsed = times.parse_iso_time(col("t"))
    parts = struct(
        parsed.alias("time"),
        times.utc_date(parsed).alias("date"),
        times.utc_hour(parsed).alias("hour"),
    )
    assert evaluate(spark, "t STRING", parts, *cases) == [
        {"time": ts, "date": ts and ts.date(), "hour": ts and ts.hour}
        for ts in cases.values()
    ]


def test_us_date_parsing_is_strict(spark):
    inputs = [
        "2/29/2024",
        "03/07/2024",
        "2/29/2023",
        " 1/1/2024",
        "1/1/24",
        "2024-01-01",
        None,
    ]
    parsed = evaluate(spark, "t STRING", times.parse_us_date(col("t")), *inputs)
    assert parsed == [date(2024, 2, 29), date(2024, 3, 7), None, None, None, None, None]


def test_calendar_fields_follow_iso_8601_at_year_boundary(spark):
    fields = times.calendar_fields(col("d"))
    week_fields = array(
        fields["week_of_year"], fields["day_of_week"], fields["is_weekend"]
    )
    dates = [date(2023, 1, 1), date(2024, 12, 30)]
    assert evaluate(spark, "d DATE", week_fields, *dates) == [[52, 7, 1], [1, 1, 0]]


def test_format_plain_decimal_avoids_scientific_notation(spark):
    numbers = [12.0, 0.1235, 0.0, 1e7, 12345678.91, -1.5e-7, 5e-4, 1.25e22, 100000001.0]
    fixed_point = [format(Decimal(repr(number)), "f") for number in numbers]
    expected = [digits if "." in digits else f"{digits}.0" for digits in fixed_point]
    formatted = evaluate(
        spark, "x DOUBLE", text.format_plain_decimal(col("x")), *numbers, None
    )
    assert formatted == [*expected, None]


def test_words_returns_lowercase_alphanumeric_tokens(spark):
    tokens = evaluate(
        spark, "t STRING", text.words(col("t")), "5G CAFÉ, a_b-İz ΟΔΟΣ", "?!", None
    )
    assert tokens == [["5g", "café", "a", "b", "İz".lower(), "οδος"], [], []]


@pytest.mark.parametrize(
    ("inclusive", "expected"),
    [(True, ["low", "mid", "high", "high"]), (False, ["low", "low", "mid", "high"])],
)
def test_tier_assignment_at_thresholds(spark, inclusive, expected):
    label = text.tier(col("x"), {"high": 20, "mid": 10}, "low", inclusive=inclusive)
    assert evaluate(spark, "x DOUBLE", label, None, 10.0, 20.0, 21.0) == expected
