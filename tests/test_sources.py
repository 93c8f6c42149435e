import random
from datetime import date
from itertools import batched

import pytest
from pyspark.sql.functions import spark_partition_id

from smeltery.errors import InvalidInputError
from smeltery.sources import files, messages
from tests.awkward_data import EDGE_CASE_TEXTS
from tests.support import column, create_df, rows, utc


def test_decode_keeps_messages_with_malformed_fields_or_bodies(spark):
    # These malformed bodies are synthetic test data.
    malformed = [
        b'{"name": "a", "n": 2',
        b'{"name": "a"} junk',
        b'[{"name": "a"}]',
        b"\xfa",
    ]
    malformed += [
        b'{"name": "a"} junk}',
        b'{"name": "a"}{"name": "b"}',
        b'{"n": 1},{"n": 2}',
    ]
    malformed += [b'{"n": 1},{"_end_of_body": 0}] junk', b'{"name": "a", "n": oops}']
    cases = {
        b' {"name": "a", "n": 2, "N": 3, "other": {"x": 1}}\n': ("a", 2, None),
        b'{"name": "a", "n": "two", "price": 1.5}': ("a", None, 1.5),
        b'{"name": "a", "n": 2147483648, "price": "NaN"}': ("a", None, None),
        **dict.fromkeys([*malformed, b"", None], (None, None, None)),
    }
    envelopes = [(body, utc("2024-01-01"), "0", n, 0) for n, body in enumerate(cases)]
    decoded_df = messages.decode_messages(
        create_df(spark, messages.ENVELOPE_SCHEMA, *envelopes),
        "name STRING, n INT, price DOUBLE",
    )
    expected = [(n, *fields) for n, fields in enumerate(cases.values())]
    assert rows(decoded_df, "sequence_number", "name", "n", "price") == expected


def test_kafka_records_are_converted_to_envelopes(spark):
    kafka_schema = "value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"
    envelopes_df = messages.kafka_envelopes(
        create_df(spark, kafka_schema, (b"{}", 3, 41, utc("2024-01-01")))
    )
    assert envelopes_df.dtypes == create_df(spark, messages.ENVELOPE_SCHEMA).dtypes
    assert rows(envelopes_df) == [(b"{}", utc("2024-01-01"), "41", 41, 3)]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    timestamp = utc("1969-12-31T23:59:59.000001")
    input_rows = [(text, timestamp, text) for text in EDGE_CASE_TEXTS]
    source_df = create_df(spark, "a STRING, t TIMESTAMP, b STRING", *input_rows)
    files.write_csv(source_df, str(tmp_path))
    loaded_df = files.read_csv(spark, str(tmp_path), source_df.schema)
    assert rows(loaded_df) == rows(source_df.replace("", None))


def test_single_column_csv_preserves_empty_rows(spark, tmp_path):
    files.write_csv(create_df(spark, "a STRING", ("x",), (None,), ("",)), str(tmp_path))
    assert column(files.read_csv(spark, str(tmp_path), "a STRING"), "a") == [
        None,
        None,
        "x",
    ]


@pytest.mark.parametrize("line_breaks", ["", "\r\n"])
def test_csv_round_trip_preserves_random_text(spark, tmp_path, line_breaks):
    rng, alphabet = random.Random(9), "a\",\\ \t#'\0\N{BOM}😀" + line_breaks
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(0, 4))) or None for _ in range(6000)
    ]
    source_df = create_df(spark, "a STRING, b STRING, c STRING", *batched(texts, 3))
    files.write_csv(source_df, str(tmp_path))
    assert rows(files.read_csv(spark, str(tmp_path), source_df.schema)) == rows(
        source_df
    )


def test_large_csv_is_split_unless_it_has_multiline_fields(spark, tmp_path, settings):
    settings("spark.sql.files.maxPartitionBytes", "1000")
    for name, record, is_split in [
        ("plain", '"a,b"\n', True),
        ("spanning", '"a\nb"\n', False),
    ]:
        (tmp_path / name).write_text("text\n" + record * 1000)
        loaded_df = files.read_csv(spark, str(tmp_path / name), "text STRING")
        assert loaded_df.count() == 1000
        assert (
            loaded_df.select(spark_partition_id()).distinct().count() > 1
        ) == is_split


@pytest.mark.parametrize(
    "write", [files.write_csv, files.write_json, files.replace_parquet]
)
def test_writers_reject_directory_with_unrelated_files(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(InvalidInputError, match="notes.txt"):
        write(spark.range(1), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]
