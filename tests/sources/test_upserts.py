"""Tests for upserts into file-based and JDBC tables. The database is in memory and opens no port."""

import uuid
from datetime import timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, localtimestamp, raise_error, when

from tests.builders import parse_timestamp
from tests.compare import assert_same_rows
from tillworks.sources.frames import create_local_dataframe
from tillworks.sources.jdbc import JdbcTable
from tillworks.sources.upserts import MergeOnReadTable, CopyOnWriteTable

SCHEMA = "id string, score double, scored_at timestamp_ntz"
NOON = parse_timestamp("2025-11-24 12:00:00.000001")


@pytest.fixture
def in_folder(spark, tmp_path):
    return CopyOnWriteTable(spark, str(tmp_path / "scores"), SCHEMA, ["id"])


@pytest.fixture
def in_orc_files(spark, tmp_path):
    return CopyOnWriteTable(spark, str(tmp_path / "scores"), SCHEMA, ["id"], "orc")


@pytest.fixture
def in_database(spark):
    url = f"jdbc:derby:memory:crm{uuid.uuid4().hex};create=true"
    return JdbcTable(
        spark, url, "scores", SCHEMA, ["id"], batch_size=100, connections=2
    )


@pytest.fixture(params=["in_folder", "in_orc_files", "in_database"])
def table(request):
    return request.getfixturevalue(request.param)


def upsert(table, *rows):
    table.create_if_absent()
    table.upsert(create_local_dataframe(table.spark, rows, SCHEMA))


def test_upsert_merges_by_key_and_is_idempotent(table):
    assert not table.exists()
    upsert(table, ("a", 1.0, NOON), ("b", 2.0, NOON))
    updates = [("b", None, None), *((f"B{i}", 3.0, NOON) for i in range(250))]
    for rows in (updates, updates, []):
        upsert(table, *rows)
    assert_same_rows(table.read(), [("a", 1.0, NOON), *updates])
    assert table.count() == 252


def test_failed_upsert_leaves_table_unchanged(spark, table):
    upsert(table, ("0", 1.0, NOON))
    score = when(col("id") < 99, 2.0).otherwise(raise_error("lost"))
    failing_df = spark.range(100).select(
        col("id").cast("string"), score, localtimestamp()
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="lost"):
        table.upsert(failing_df.toDF("id", "score", "scored_at"))
    upsert(table, ("1", 3.0, NOON))
    assert_same_rows(table.read(), [("0", 1.0, NOON), ("1", 3.0, NOON)])


def test_jdbc_upsert_deduplicates_rows_from_retried_tasks(in_database):
    upsert(in_database, ("a", 1.0, NOON), ("a", 1.0, NOON))
    assert in_database.count() == 1


@pytest.mark.parametrize("kind", [CopyOnWriteTable, MergeOnReadTable])
def test_path_query_and_existing_view_return_latest_rows_after_many_upserts(
    spark, tmp_path, kind
):
    table = kind(spark, str(tmp_path / "scores"), SCHEMA, ["id"])
    expected = {}
    table.create_if_absent()
    assert table.create_view("current_scores", "default").isEmpty()
    for batch_id in range(20):
        rows = [
            (key, float(batch_id), None)
            for key in (str(batch_id % 7), f"own {batch_id}", None)
        ]
        upsert_kwargs = {"batch": batch_id} if kind is MergeOnReadTable else {}
        table.upsert(create_local_dataframe(spark, rows, SCHEMA), **upsert_kwargs)
        expected |= {row[0]: row for row in rows}
    assert_same_rows(table.read(), expected.values())
    assert_same_rows(spark.sql(table.select_by_path()), expected.values())
    assert_same_rows(spark.newSession().table("current_scores"), expected.values())


def test_timestamp_keyed_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = CopyOnWriteTable(spark, str(tmp_path / "hours"), SCHEMA, ["scored_at"])
    evening = NOON + timedelta(hours=8)
    tomorrow = NOON + timedelta(days=1)
    upsert(table, ("a", 1.0, NOON), ("b", 1.0, evening), ("c", 1.0, tomorrow))
    files_before = set(table.read().inputFiles())
    upsert(table, ("a", 2.0, NOON))
    assert_same_rows(
        table.read().drop("scored_at"), [("a", 2.0), ("b", 1.0), ("c", 1.0)]
    )
    (rewritten_file,) = files_before - set(table.read().inputFiles())
    assert f"day={NOON.date()}" in rewritten_file


def test_merge_on_read_upsert_preserves_existing_reader_snapshot(spark, tmp_path):
    table = MergeOnReadTable(spark, str(tmp_path / "scores"), SCHEMA, ["id"])
    table.upsert(create_local_dataframe(spark, [("a", 0.0, NOON)], SCHEMA), batch=0)
    snapshot_df = table.read()
    for batch_id in (1, 2, 2):
        table.upsert(
            create_local_dataframe(spark, [("a", float(batch_id), NOON)], SCHEMA),
            batch_id,
        )
    assert (snapshot_df.collect(), table.read().collect()) == (
        [("a", 0.0, NOON)],
        [("a", 2.0, NOON)],
    )


def test_sql_server_merge_ends_with_semicolon(spark):
    table = JdbcTable(
        spark, "jdbc:sqlserver://crm.example", "scores", "id string, n int", ["id"]
    )
    assert table.merge_statement("staged") == (
        "MERGE INTO scores t USING staged s ON (t.id = s.id) WHEN MATCHED THEN UPDATE SET n = s.n "
        "WHEN NOT MATCHED THEN INSERT (id, n) VALUES (s.id, s.n);"
    )
