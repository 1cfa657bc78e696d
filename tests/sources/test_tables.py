"""Tests for file-based tables, CSV readers and the shared checkpoint directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, rand

from tests.compare import assert_same_rows
from tillworks.errors import JobError, MissingInputError
from tillworks.sources import files
from tillworks.sources.csv_files import read_inferred_csv, read_typed_csv
from tillworks.sources.frames import (
    materialize,
    create_local_dataframe,
    materialize_with_cleanup,
)
from tillworks.sources.tables import DatePartitionedTable, Table

MONDAY, TUESDAY, WEDNESDAY = (date(2025, 11, day) for day in (24, 25, 26))


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_append_evolves_schema_without_rewriting_existing_files(
    spark, tmp_path, file_format
):
    table = Table(spark, str(tmp_path / "table"), file_format=file_format)
    table.append(spark.range(1))
    files_before = set(table.read().inputFiles())
    table.append(spark.range(1, 2).withColumn("channel", lit("web")))
    assert_same_rows(table.read(), [(0, None), (1, "web")])
    assert files_before < set(table.read().inputFiles())


def test_replace_partitions_overwrites_or_clears_only_target_dates(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path / "table"), "value int")
    days = [MONDAY, TUESDAY, WEDNESDAY]
    table.replace_partitions(
        create_local_dataframe(spark, [(1, day) for day in days], table.schema)
    )
    table.replace_partitions(
        create_local_dataframe(spark, [(2, TUESDAY)], table.schema), days[1:]
    )
    assert_same_rows(table.read(), [(1, MONDAY), (2, TUESDAY)])
    assert_same_rows(table.read_dates(days[1:]), [(2, TUESDAY)])
    with pytest.raises(MissingInputError):
        table.read_dates([date(2025, 1, 1)])


def test_path_based_view_reflects_later_writes(spark, tmp_path):
    table = Table(spark, str(tmp_path / "odd `name`"))
    table.replace(spark.range(1))
    table.create_view("numbers")
    table.create_view("lasting_numbers", database="default")
    table.replace(spark.range(5, 7))
    assert_same_rows(spark.sql("SELECT * FROM numbers"), [(5,), (6,)])
    assert_same_rows(spark.table("default.lasting_numbers"), [(5,), (6,)])
    assert_same_rows(spark.sql(table.select_by_path()), [(5,), (6,)])


def test_csv_is_read_with_positional_or_inferred_schema(spark, tmp_path):
    path = tmp_path / "sales.csv"
    path.write_text('a,b,c,d\n1,P1,"mug, ""red""",6\n2,P2,,six\n')
    assert_same_rows(
        read_typed_csv(spark, str(path)),
        [("1", "P1", 'mug, "red"', 6, *[None] * 4), ("2", "P2", *[None] * 6)],
    )
    assert read_inferred_csv(spark, str(path)).dtypes[::3] == [
        ("a", "int"),
        ("d", "string"),
    ]


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3).withColumn("draw", rand()))
    assert materialized_df.collect() == materialized_df.collect()
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_materialize_with_cleanup_deletes_intermediate_results(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    input_df = materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    result = materialize_with_cleanup(
        lambda: materialize(materialize(input_df).filter("id > 0"))
    )
    assert (result.rows.count(), input_df.count()) == (2, 3)
    assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        files.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_owned_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(JobError):
        files.OwnedFolder(spark, str(tmp_path))


@pytest.mark.parametrize("name", ["", "..", "../bronze"])
def test_rejects_empty_or_path_traversal_table_name(lake, name):
    with pytest.raises(JobError):
        lake.gold(name)
