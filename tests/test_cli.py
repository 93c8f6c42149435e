import json

import pytest

from smeltery.cli import main
from smeltery.errors import InvalidInputError
from tests.plans.test_energy import CUSTOMERS_CSV, PLANS_CSV
from tests.support import rows


def test_query_prints_results_or_writes_parquet(spark, data_dir, tmp_path, capsys):
    command = ["query", "trips", "vendor_totals", data_dir]
    assert main(command) == 0
    assert "Tarnwick Inc." in capsys.readouterr().out
    main([*command, "--output", str(tmp_path / "totals")])
    assert spark.read.parquet(str(tmp_path / "totals")).count() == 2


def test_import_csv_reports_failed_files_and_exits_nonzero(spark, tmp_path):
    landing_dir = tmp_path / "drop 50%"
    report_path = str(tmp_path / "report")
    landing_dir.mkdir()
    (landing_dir / "good.csv").write_text("a,b\n1,2\nshort\n")
    command = ["import-csv", str(landing_dir), str(tmp_path / "lake")]
    assert main(command) == 0
    (landing_dir / "latin.csv").write_bytes("name\nJosé\n".encode("latin-1"))
    (landing_dir / "void.csv").touch()
    assert main([*command, "--output", report_path]) == 1
    columns = ("table_name", "status", "loaded_rows", "bad_record_nos", "error")
    assert rows(spark.read.parquet(report_path), *columns) == [
        ("good", "SUCCESS", 1, [2], None),
        ("latin", "FAILED", 0, [], "the file is not UTF-8"),
        ("void", "FAILED", 0, [], "the file has no header record"),
    ]


def test_held_readings_are_reported_until_customer_is_valid(spark, tmp_path):
    input_dirs = readings_dir, customers_dir, plans_dir = [
        tmp_path / name for name in ("r", "c", "p")
    ]
    for input_dir in input_dirs:
        input_dir.mkdir()
    lake_dir = str(tmp_path / "lake")
    command = ["energy", *map(str, input_dirs), lake_dir]

    def run_and_report_held_readings(report_name):
        report_path = str(tmp_path / report_name)
        assert main([*command, "--hold-unknown"]) == 0
        assert main(["energy-waiting", lake_dir, "--output", report_path]) == 0
        return rows(
            spark.read.parquet(report_path),
            "customer_id",
            "reason",
            "readings",
            "total_kwh",
        )

    readings = [
        ("C1", 1.0),
        ("C3", 0.1),
        ("C3", 0.205),
        ("C3", -4.0),
        ("C4", 2.0),
        (None, 3.0),
    ]
    lines = (
        json.dumps({"customer_id": customer_id, "kwh_reading": kwh})
        for customer_id, kwh in readings
    )
    (readings_dir / "1.json").write_text("\n".join(lines))
    (customers_dir / "1.csv").write_text(CUSTOMERS_CSV)
    (plans_dir / "1.csv").write_text(PLANS_CSV)
    assert run_and_report_held_readings("first") == [
        ("C3", "rejected", 2, 0.31),
        ("C4", "missing", 1, 2.0),
    ]
    with pytest.raises(InvalidInputError, match="hold_unknown"):
        main(command)
    (customers_dir / "2.csv").write_text(
        f"{CUSTOMERS_CSV.splitlines()[0]}\nC3,,,cy@example.com,,,,,P1\n"
    )
    assert run_and_report_held_readings("second") == [("C4", "missing", 1, 2.0)]


def test_rescued_trip_values_are_reported_per_file(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    lake_dir = str(tmp_path / "lake")
    report_path = str(tmp_path / "report")
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_text(
        "vendorid,fare_amount\n" + "1,2.5\n" * 4 + "NA,1,extra,\n"
    )
    (landing_dir / "b.csv").write_text("vendorid,fare_amount\nNA,12F\n?,3\n")
    assert main(["trips", str(landing_dir), lake_dir]) == 0
    assert main(["trips-rescued", lake_dir, "--output", report_path]) == 0
    assert [
        (file[-5:], *rest) for file, *rest in rows(spark.read.parquet(report_path))
    ] == [
        ("a.csv", "surplus_fields", 1, "extra"),
        ("a.csv", "vendorid", 1, "NA"),
        ("b.csv", "fare_amount", 1, "12F"),
        ("b.csv", "vendorid", 2, "?"),
    ]
