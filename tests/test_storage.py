from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count
from pyspark.sql.types import StructType

from smeltery import Schema
from smeltery.errors import SPARK_FAILURES, InvalidInputError
from smeltery.session import default_settings, new_scratch_path, stage, temporary_stages
from smeltery.storage import maintenance
from smeltery.storage.profile import profile_schema, profile_tables
from tests.support import column, create_df, rows

ID_NAME_SCHEMA = "id INT, name STRING"


def test_stage_writes_under_checkpoint_dir(spark):
    staged_df = stage(spark.range(3), "numbers")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path for path in staged_df.inputFiles()
    )
    assert column(staged_df, "id") == [0, 1, 2]


def test_temporary_stages_cleans_up_only_its_own_tables(spark):
    with temporary_stages(spark) as stage_temporary:
        numbers_df = stage_temporary(spark.range(3), "numbers")
        temp_files = numbers_df.inputFiles()
        doubled_df = stage(numbers_df.selectExpr("2 * id AS id"), "numbers")
    assert not any(Path(path.removeprefix("file://")).exists() for path in temp_files)
    assert column(doubled_df, "id") == [0, 2, 4]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(
            SimpleNamespace(sparkContext=spark_context, conf={}), "numbers"
        )


def test_default_settings_respect_session_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "99", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None


def test_table_is_seeded_only_on_creation(spark, schema):
    table = schema.table("people")
    table_schema = StructType.fromDDL(ID_NAME_SCHEMA)
    seed_df = create_df(spark, ID_NAME_SCHEMA, (1, "a"))
    assert table.create(table_schema, "Ann's list", {"kind": "demo"}, seed_df)
    assert not table.create(table_schema, seed=seed_df)
    assert spark.catalog.getTable(table.name).description == "Ann's list"
    table.unregister()
    assert not table.create(table_schema, seed=seed_df)
    assert rows(table.read()) == [(1, "a")]


def test_table_is_not_created_when_seed_fails(spark, schema):
    table = schema.table("people")
    with pytest.raises(SPARK_FAILURES):
        table.create(
            StructType.fromDDL(ID_NAME_SCHEMA),
            seed=spark.range(3).selectExpr("1 / id AS id"),
        )
    assert not table.exists()


def test_insert_overwrite_preserves_table_definition(spark, schema):
    table = schema.table("people")
    table.create(
        StructType.fromDDL(ID_NAME_SCHEMA),
        "People",
        {"kind": "demo"},
        create_df(spark, ID_NAME_SCHEMA, (1, "a")),
    )
    table.insert(create_df(spark, "x INT, y STRING", (2, "b")), overwrite=True)
    assert rows(table.read(), "id", "name") == [(2, "b")]
    assert ("kind", "demo") in rows(spark.sql(f"SHOW TBLPROPERTIES {table.name}"))


def test_append_resolves_columns_by_name_and_evolves_schema(spark, schema):
    table = schema.table("people")
    table.append(create_df(spark, ID_NAME_SCHEMA, (1, "a")))
    table.append(create_df(spark, "age INT, id INT", (30, 2)))
    assert rows(table.read()) == [(1, "a", None), (2, None, 30)]
    table.unregister()
    assert rows(table.read(), "id", "name", "age") == [(1, "a", None), (2, None, 30)]


def test_schema_supports_custom_format_and_special_characters_in_path(spark, tmp_path):
    schema = Schema(spark, "orc_tables", str(tmp_path / "Ann's lake"), "orc")
    for table in (schema.table("plain"), schema.swap_table("swapped")):
        table.replace(create_df(spark, ID_NAME_SCHEMA, (1, "a")))
        table.append(create_df(spark, ID_NAME_SCHEMA, (2, "b")))
        assert column(table.read(), "id") == [1, 2]
        assert all(path.endswith(".orc") for path in table.read().inputFiles())


def test_existing_schema_rejects_different_location(spark, schema, tmp_path):
    with pytest.raises(InvalidInputError, match="already exists"):
        Schema(spark, schema.name, str(tmp_path))


def test_swap_table_supports_self_overwrite_and_keeps_data_on_failed_write(
    spark, schema
):
    table = schema.swap_table("counter")
    table.replace(create_df(spark, "n INT", (0,)))
    for _ in range(3):
        table.replace(table.read().selectExpr("n + 1 AS n"))
    with pytest.raises(SPARK_FAILURES):
        table.replace(table.read().selectExpr("int(n / (n - 3)) AS n"))
    assert rows(table.read()) == rows(spark.table(table.name)) == [(3,)]
    table.unregister()
    assert rows(table.read()) == [(3,)]


def test_upsert_is_idempotent_and_leaves_table_unchanged_on_conflict(spark, schema):
    table = schema.swap_table("people")
    for source_rows in ([(1, "a"), (2, "b")], [(2, None)], [(2, None)]):
        maintenance.upsert_table(
            table, create_df(spark, ID_NAME_SCHEMA, *source_rows), ["id"]
        )
    with pytest.raises(InvalidInputError):
        maintenance.upsert_table(
            table, create_df(spark, ID_NAME_SCHEMA, (1, "x"), (1, "y")), ["id"]
        )
    assert rows(table.read()) == [(1, "a"), (2, None)]


def test_backfilling_copy_does_not_modify_original(spark, schema):
    original = schema.table("original")
    copy = schema.swap_table("copy")
    original.replace(create_df(spark, ID_NAME_SCHEMA, (1, "a")))
    maintenance.copy_table(original, copy)
    maintenance.backfill_columns(copy, {"label": concat("name", "id")})
    assert (rows(original.read()), rows(copy.read())) == ([(1, "a")], [(1, "a", "a1")])


def test_view_reflects_changes_and_materialized_view_requires_refresh(spark, schema):
    table = schema.swap_table("people")
    table.replace(create_df(spark, ID_NAME_SCHEMA, (1, "a")))
    schema.define_view("total", f"SELECT sum(id) AS n FROM {table.name}")
    materialized = schema.materialize("total")
    table.replace(create_df(spark, ID_NAME_SCHEMA, (5, "a")))
    assert (rows(spark.table(f"{schema.name}.total")), rows(materialized.read())) == (
        [(5,)],
        [(1,)],
    )
    assert rows(schema.materialize("total").read()) == [(5,)]


def test_clustered_write_range_partitions_files_and_splits_hot_key(
    spark, schema, settings
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = schema.table("events")
    skewed_df = spark.range(0, 16_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 50, id % 99) AS day"
    )
    table.replace_clustered(skewed_df, ["day"])
    by_file = table.read().groupBy("_metadata.file_path")
    file_stats = rows(
        by_file.agg(F.min("day"), F.max("day"), count("*")).drop("file_path")
    )
    assert all(previous[1] <= current[0] for previous, current in pairwise(file_stats))
    assert sum(row_count for *_, row_count in file_stats) == 16_000
    assert max(row_count for *_, row_count in file_stats) < 4_000


def test_profile_tables_reports_unreadable_table_and_continues(spark, schema, tmp_path):
    table = schema.table("people")
    table.replace(spark.range(0, 10, numPartitions=2))
    profile_df = profile_tables(
        spark, {"gone": str(tmp_path / "gone"), "people": table.location}
    )
    missing, people = profile_df.orderBy("table_name").collect()
    assert missing.row_count is None and "PATH_NOT_FOUND" in missing.error
    assert (people.row_count, people.column_names, people.file_count) == (10, ["id"], 2)
    assert people.size_bytes > 0 and people.is_small


def test_profile_schema_lists_tables_with_comments_and_properties(spark, schema):
    schema.table("people").create(
        StructType.fromDDL(ID_NAME_SCHEMA), "People", {"kind": "demo"}
    )
    for row_count in (5, 3):
        schema.swap_table("numbers").replace(spark.range(row_count))
    schema.define_view("one", "SELECT 1 AS n")
    assert rows(
        profile_schema(schema), "table_name", "row_count", "comment", "properties"
    ) == [
        ("numbers", 3, None, []),
        ("people", 0, "People", [("kind", "demo")]),
    ]
