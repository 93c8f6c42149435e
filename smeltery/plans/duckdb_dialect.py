"""DuckDB SQL fragments shared by the reference queries that compute expected job results."""

ISO_8601 = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?"


def decimal(value: str) -> str:
    """Build SQL that casts a double to a decimal via its string representation."""
    return f"CAST(CAST({value} AS VARCHAR) AS DECIMAL(18, 6))"


def double(value: str) -> str:
    """Build SQL that casts a decimal to the nearest double."""
    return f"CAST(CAST({value} AS VARCHAR) AS DOUBLE)"


def divide_to_cents(dividend: str, divisor: str = "1") -> str:
    """Build SQL that divides decimals to two places with integer math (ties away from zero)."""
    num, denom = (
        f"(({x})::DECIMAL(30, 6) * 1000000)::HUGEINT" for x in (dividend, divisor)
    )
    cents = f"(200 * abs({num}) + abs({denom})) // nullif(2 * abs({denom}), 0)"
    return f"CAST(sign({num}) * sign({denom}) * ({cents}) AS DOUBLE) / 100"


def to_utc_timestamp(timestamp: str) -> str:
    """Build SQL that converts a stored timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def parse_iso_timestamp(text: str) -> str:
    """Build SQL that parses an ISO 8601 string to a naive UTC timestamp, or null if invalid."""
    with_offset = (
        f"trim({text}) || if(regexp_matches(trim({text}), 'T.*[Z+-]'), '', 'Z')"
    )
    parsed = to_utc_timestamp(f"TRY_CAST({with_offset} AS TIMESTAMPTZ)")
    return f"CASE WHEN regexp_full_match(trim({text}), '{ISO_8601}') THEN {parsed} END"


def word_counts(source: str, key: str, text: str) -> str:
    """Build a query for the count ``n`` per ``id`` and ``word``, with each id's L2 ``norm``."""
    words = rf"regexp_extract_all({text}, '[\pL\p{{Nd}}]+')"
    return f"""
        SELECT id, word, count(*) AS n, sqrt(sum(count(*) ** 2) OVER (PARTITION BY id)) AS norm
        FROM (SELECT {key} AS id, lower(unnest({words})) AS word FROM {source})
        GROUP BY id, word
    """
