"""Generators for small edge-case test datasets. All values are synthetic."""

import json
import random
from datetime import date, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import utc

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "plain",
    "Plain",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash",
    "ends in \\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "\n",
    "\r",
    "#hash",
    "tab\t",
    "NA",
    "NULL",
    "007",
    "Größe 😀",
]


def write_edge_case_data(output_dir, like, seed=7):
    """Write every dataset to ``output_dir``, using the schemas found in the ``like`` directory."""
    pick = random.Random(seed)
    for name, generate_rows in _DATASET_GENERATORS.items():
        schema = pq.read_schema(f"{like}/{name}.parquet")
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in generate_rows(pick)
        ]
        pick.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def write_empty_data(output_dir, like):
    for name in _DATASET_GENERATORS:
        empty_table = pq.read_schema(f"{like}/{name}.parquet").empty_table()
        pq.write_table(empty_table, f"{output_dir}/{name}.parquet")
    return str(output_dir)


def _with_duplicates(pick, rows):
    return rows + pick.choices(rows, k=len(rows) // 5)


def _random_timestamp_string(pick, ts):
    iso = ts.strftime("%Y-%m-%dT%H:%M:%S")
    valid = [iso, f" {iso} ", f"{iso}.5Z", f"{iso}.000001+05:30", f"{iso}-11:00"]
    malformed = [None, "", "n/a", "2024", f"{iso}x"]
    out_of_range = ["2024-02-30T10:00:00", "2024-01-05T25:00:00"]
    epoch_outliers = ["1970-01-01T00:00:00", "1970-01-01T00:00:00+05:30"]
    return pick.choice(valid * 8 + malformed + out_of_range + epoch_outliers)


def _order_messages(pick):
    amounts = [0, 0.005, 1.005, 2.675, -1.005, 0.1, 0.2, 1000, 2500.0]
    raw_amounts = [None, "tbd", "NaN", "1.5", True, *amounts]
    malformed = [
        None,
        b"",
        b"[]",
        b"null",
        b"\xfa\xfb",
        b'{"order_id": "cut',
        b"{'order_id': 'x'}",
    ]
    rows = []
    for i in range(600):
        arrival_time = utc("2024-01-30") + timedelta(
            days=pick.choice([0, 1, 2, 3, 30, 31, 32])
        )
        arrival_time += timedelta(hours=pick.choice([0, 1, 12, 23]))
        delay = timedelta(days=pick.choice([0, 0, 1, 30]))
        fields = {
            "order_id": f"O{i}",
            "customer_id": pick.choice([None, "", "C1", "C1", "c1", "C2", "C3"]),
            "customer_name": pick.choice([None, "Ann", "Bo"]),
            "location": pick.choice([None, "", "Oslo", "oslo ", "Åre"]),
            "product_id": pick.choice(
                [None, "", "P1", "P1", "p1", *(f"P{n}" for n in range(60))]
            ),
            "product_name": pick.choice([None, "", "Lamp", "Desk"]),
            "category": pick.choice([None, "Home", "Work"]),
            "brand": pick.choice([None, "", "Acme", "Zed"]),
            "order_status": pick.choice(
                [None, "delivered", "Delivered", "pending", "pending "]
            ),
            "payment_method": "card",
            "quantity": pick.choice([None, "two", "2", 1.5, 2**31, 0, 1, 1, -1, 3]),
            "Quantity": 9,
            "discount_pct": pick.choice([None, 0, 0.00005, 0.05, 0.125, -0.1]),
            "total_amount": pick.choice(raw_amounts),
            "base_price": pick.choice(raw_amounts),
            "unit_price": pick.choice(raw_amounts),
            "order_timestamp": _random_timestamp_string(pick, arrival_time - delay),
        }
        payload = {
            name: value for name, value in fields.items() if pick.random() > 0.03
        }
        body = (
            pick.choice(malformed)
            if pick.random() < 0.05
            else json.dumps(payload).encode()
        )
        rows.append((i // 3, i % 3, str(i), arrival_time, body))
    return _with_duplicates(pick, rows)


def _taxi_trips(pick):
    def random_time_string(ts):
        short = f"{ts.month}/{ts.day}/{ts:%y} {ts.hour}:{ts:%M}"
        twelve_hour = ts.strftime("%m/%d/%Y %I:%M:%S %p")
        valid = [
            short,
            ts.strftime("%Y-%m-%d %H:%M:%S"),
            twelve_hour,
            twelve_hour.lower(),
        ]
        malformed = [
            f" {short}",
            f"{twelve_hour} ",
            "2/30/24 1:00",
            "001/1/24 1:00",
            "1/1/2025 1:00",
            "2025-01-01T01:00:00",
            "2023-02-29 01:00:00",
            "01/01/2024 13:00:00 PM",
            pick.choice(EDGE_CASE_TEXTS),
            pick.choice(EDGE_CASE_TEXTS),
        ]
        return pick.choice(valid * 15 + malformed)

    days = [
        "2020-01-01",
        "2020-01-02",
        "2023-12-31",
        "2024-01-31",
        "2024-02-01",
        "2024-02-10",
    ]
    days += [
        "2026-03-01",
        *(f"2024-01-{day:02}" for day in (1, 1, 2, 3, 5, 6, 7, 8, 9, 12)),
    ]
    rows = []
    for _ in range(900):
        pickup = utc(pick.choice(days)) + timedelta(
            minutes=pick.choice([0, 30, 720, 1439])
        )
        dropoff = pickup + timedelta(seconds=pick.choice([-60, 0, 61, 1800]))
        amounts = [
            pick.choice([None, 0.0, 0.1, 0.2, 1.005, -7.5, 12.0, 1e7]) for _ in range(8)
        ]
        rows.append(
            (
                pick.choice([date(2023, 12, 1), date(2024, 1, 1)]),
                pick.choice([None, 0, 1, 1, 2]),
                random_time_string(pickup),
                random_time_string(dropoff),
                pick.choice(["Y", "N", pick.choice(EDGE_CASE_TEXTS)]),
                pick.choice([None, 1, 6, 99]),
                *pick.choices([None, 0, 2, 2, 10, 10, 265, 265, 266], k=2),
                pick.choice([None, 0, 2**31 - 1]),
                pick.choice([None, 0.0, 10.0, 10.01, -3.0, 1e9]),
                *amounts[:5],
                None,
                *amounts[5:7],
                pick.choice([None, 0, 1, 1, 2, 6]),
                pick.choice([None, 1, 2, 3]),
                amounts[7],
            )
        )
    return _with_duplicates(pick, rows)


_METER_CUSTOMER_IDS = [
    None,
    "",
    " ",
    "M1",
    "M1",
    "m1",
    *(f"M{i}" for i in range(2, 14)),
]


def _meter_readings(pick):
    rows = []
    for _ in range(700):
        reading_time = utc(
            pick.choice(["2024-02-21", "2024-02-22", "2024-02-29", "2024-03-01"])
        )
        reading_time += timedelta(seconds=pick.choice([0, 43200, 86399]))
        rows.append(
            (
                pick.choice(_METER_CUSTOMER_IDS),
                pick.choice(
                    [None, 0.0, -1.0, 0.001, 0.005, 1.005, 2.675, 10.0, 20.0, 3e7]
                ),
                pick.choice([None, "", "main"]),
                pick.choice(EDGE_CASE_TEXTS),
                _random_timestamp_string(pick, reading_time),
                reading_time + timedelta(days=pick.choice([0, 0, 1])),
            )
        )
    return _with_duplicates(pick, rows)


def _energy_customers(pick):
    emails = ["a@b.c"] * 12 + ["@.", "a@\n.c", "a.b@c", "", None]
    rows = [
        (
            customer_id,
            pick.choice([None, "", "Diamond", "diamond", "La Diamondra"]),
            pick.choice(EDGE_CASE_TEXTS),
            pick.choice(emails),
            text,
            pick.choice([None, "Oslo", " Oslo"]),
            pick.choice([None, "", "QA", "QA", "qa"]),
            pick.choice(["007", None]),
            pick.choice([None, "", "P1", "P1", "P2", "P3", "P4", "P9"]),
        )
        for customer_id, text in zip(
            _METER_CUSTOMER_IDS * 2, EDGE_CASE_TEXTS * 2, strict=False
        )
    ]
    return _with_duplicates(pick, rows)


def _energy_plans(_):
    return [
        ("P1", "Home", 0.125, "1/1/2023", "12/31/2025"),
        ("P2", "Home", 0.0005, "02/29/2024", "2/29/2023"),
        ("P2", 'Flex, "new"', 2.0, " 1/1/2023", "1/1/23"),
        ("P3", "", 0.1, "", None),
        ("P4", "Free", 0.0, "1/1/2023", "open"),
        ("", "Nameless", 0.1, "001/1/2023", "2023-01-01"),
        (None, None, None, None, None),
    ]


def _random_issue_text(pick):
    tokenless_texts = [None, "", "?!", "😀"]
    vocabulary = (
        "router Router slow bill BILL wrong the the café 5G 42 сбой 故障 a_b".split()
    )
    if pick.random() < 0.1:
        return pick.choice(tokenless_texts)
    return pick.choice([" ", ", ", "-"]).join(
        pick.choices(vocabulary, k=pick.randint(1, 5))
    )


def _support_tickets(pick):
    rows = [
        (
            f"T{i}",
            pick.choice([None, "S1", "S2"]),
            "unheard" if i == 0 else _random_issue_text(pick),
            pick.choice([None, "Billing", "Network"]),
            None if i == 0 else pick.choice([None, "", "Restarted.", "Refunded."]),
            pick.choice([None, date(2023, 12, 31), date(2024, 1, 1)]),
            None,
            3,
            "open",
        )
        for i in range(120)
    ]
    return _with_duplicates(pick, rows)


def _support_customers(pick):
    return [
        (
            pick.choice([None, "", "S1", "S2", "S3"]),
            pick.choice([None, None, None, "Ann", "ann"]),
            pick.choice([None, "Basic", "Plus"]),
            pick.choice([None, 0.0, 1.5]),
            pick.choice([None, 0.0, 100.0, 19.99]),
            pick.choice([None, -7, 0, 7, 20, 45]),
        )
        for _ in range(20)
    ]


def _search_requests(pick):
    usage_queries = [
        None,
        "",
        "zzz",
        "high usage Diamond",
        "LOW low Oslo 2024",
        "plan Home 0",
    ]
    return [
        (
            request_id,
            index_name,
            pick.choice([None, "", "S1", "S2", "S3", "S9"]),
            (
                pick.choice(usage_queries)
                if index_name == "usage"
                else _random_issue_text(pick)
            ),
            pick.choice([None, None, None, "", "QA", "qa"]),
            pick.choice([None, None, None, "", "Home"]),
            pick.choice([None, None, -1.0, 20.0, 3e7, 1e12]),
            pick.choice([None, -1, 0, 1, 4, 5000]),
        )
        for request_id, index_name in enumerate(
            ["tickets", "usage"] * 25 + ["Tickets", "other"]
        )
    ]


_MODIFIED_TIMESTAMPS = [
    utc(ts)
    for ts in ("2010-12-31T23:59:59.999999", "2011-01-01", "2015-01-01", "2016-03-27")
]


def _erp_order_headers(pick):
    order_ids = [-(2**62), 0, 2**62, *range(1, 46)]
    return [
        (
            order_id,
            pick.choice(
                [None, utc("1969-12-31T23:59:59.000001"), *_MODIFIED_TIMESTAMPS]
            ),
            None,
            pick.choice([None, 1]),
            pick.choice([None, True, False]),
            1,
            None,
            pick.choice(
                [
                    None,
                    Decimal("0.0000"),
                    Decimal("-0.0001"),
                    Decimal("9" * 15 + ".9999"),
                ]
            ),
            comment,
            pick.choice(["guid", " guid "]),
            pick.choice(_MODIFIED_TIMESTAMPS),
        )
        for order_id, comment in zip(
            order_ids, ["long, " * 9000, *EDGE_CASE_TEXTS * 2], strict=False
        )
    ]


def _erp_entity_addresses(pick):
    return [
        (
            n // 4,
            n % 4,
            1,
            pick.choice(EDGE_CASE_TEXTS),
            pick.choice(_MODIFIED_TIMESTAMPS),
        )
        for n in range(30)
    ]


def _erp_address_extracts(pick):
    rows = [
        (
            address_id,
            pick.choice(["1 Main St"] * 4 + ["1 Main St "]),
            pick.choice([None] * 4 + [""]),
            None,
            "007",
            pick.choice(_MODIFIED_TIMESTAMPS[:1] * 4 + _MODIFIED_TIMESTAMPS),
            utc("2015-06-01") + timedelta(weeks=week, microseconds=week),
        )
        for week in range(4)
        for address_id in range(25)
        if pick.random() < 0.8
    ]
    return _with_duplicates(pick, rows)


def _csv_files(pick):
    def format_field(text):
        unquoted = text is None or (
            pick.random() < 0.7 and not set(text) & set(',"\r\n')
        )
        return text or "" if unquoted else '"' + text.replace('"', '""') + '"'

    file_names = [
        "a.csv",
        "A.csv",
        "a.txt",
        "a (1).csv",
        "x.y.csv",
        "no-dot",
        "Über.csv",
        "o'k.csv",
    ]
    headers = [
        "id",
        "ID",
        "id_1",
        " id ",
        "",
        "2nd",
        "Col2",
        "_file_id",
        "Größe, cm",
        "x" * 120,
    ]
    rows = [(0, "a.csv", ""), (1, "a.csv", "\N{BOM}\r\n\n"), (2, "never.csv", "\n")]
    for file_id in range(3, 60):
        file_name, newline = pick.choice(file_names), pick.choice(["\n", "\r\n"])
        width = 1 + file_names.index(file_name)
        widths = pick.choice([[width], [width] * 5 + [width + 1], [width, width + 1]])
        records = [pick.choices(headers + ["two\nlines"], k=width)]
        records += [
            pick.choices(EDGE_CASE_TEXTS, k=pick.choice(widths))
            for _ in range(file_id % 30)
        ]
        lines = [
            ",".join(map(format_field, record)) + pick.choice(["", "", newline])
            for record in records
        ]
        rows.append(
            (
                file_id,
                file_name,
                pick.choice(["", "\N{BOM}", newline]) + newline.join(lines),
            )
        )
    return [*rows, (60, "long.csv", 'text\n"' + 'say ""hi"",\n' * 20_000 + '"')]


def _embeddings(pick):
    def random_vector():
        return [pick.gauss(0, 1) * 5 for _ in range(64)]

    duplicate = random_vector()
    base_vector = random_vector()
    invalid = [
        None,
        [],
        [1.0] * 63,
        [0.0] * 64,
        [None] + [1.0] * 63,
        [float("nan")] * 64,
    ]
    vectors = [
        *invalid,
        [float("inf")] * 64,
        *[duplicate] * 150,
        *(random_vector() for _ in range(300)),
    ]
    rows = [
        (vector_id, v, pick.choice([None, 0, 1, -2]))
        for vector_id, v in enumerate(vectors)
    ]
    return [
        *rows,
        (-1, base_vector, 7),
        (-2, [-x for x in base_vector], 7),
        (-3, random_vector(), 8),
    ]


def _conversations(pick):
    texts = [None, "", " hi ", "{text}", "é" * 150, "😀" * 151]
    roles = [None, "system", "User", "user", "user", "assistant", "assistant"]
    return [
        (
            int(pick.expovariate(0.2)),
            pick.choice([None, 0, 1, 2]),
            pick.choice(roles),
            text,
        )
        for text in texts * 30
    ]


def _taxi_drift_lines(pick):
    values = [
        None,
        "1",
        "-2",
        "007",
        "NA",
        "12F",
        "NaN",
        "3,50",
        'say "hi"',
        "two\nlines",
    ]
    surplus_fields = [None, [], ["x"], ["", "a,b", None, '"'], ["two\nlines"]]
    widening_values = {date(2024, 4, 1): "9999999999", date(2024, 5, 1): "1.5"}
    return [
        (
            month,
            pick.choice(values),
            "4/1/24 8:00",
            pick.choice(values),
            "N",
            *pick.choices([*values, widening_value], k=16),
            pick.choice(surplus_fields),
        )
        for month, widening_value in widening_values.items()
        for _ in range(60)
    ]


def _energy_customer_arrivals(pick):
    days = ["2024-02-24", "2024-02-25", "2024-03-01", "2024-03-09"]
    return [
        (pick.choice(_METER_CUSTOMER_IDS), utc(pick.choice(days))) for _ in range(16)
    ]


_DATASET_GENERATORS = {
    "order_messages": _order_messages,
    "taxi_trips": _taxi_trips,
    "meter_readings": _meter_readings,
    "energy_customers": _energy_customers,
    "energy_plans": _energy_plans,
    "support_tickets": _support_tickets,
    "support_customers": _support_customers,
    "search_requests": _search_requests,
    "erp_order_headers": _erp_order_headers,
    "erp_entity_addresses": _erp_entity_addresses,
    "erp_address_extracts": _erp_address_extracts,
    "csv_files": _csv_files,
    "embeddings": _embeddings,
    "conversations": _conversations,
    "taxi_drift_lines": _taxi_drift_lines,
    "energy_customer_arrivals": _energy_customer_arrivals,
}
