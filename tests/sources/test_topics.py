"""Tests that topics assign a unique ID to every message."""

from pyspark.sql.functions import col, lit, timestamp_seconds

from tests.builders import parse_timestamp
from tillworks.sources.topics import FileTopic, kafka_records_to_messages


def test_message_ids_are_unique_and_increase_across_publishes(spark, tmp_path):
    topic = FileTopic(spark, str(tmp_path / "topic"))
    for payload in ("first", "second"):
        topic.publish(spark.range(20).select(lit(payload).alias("payload")))
    messages = sorted(topic.messages.read().collect())
    assert [message.payload for message in messages] == ["first"] * 20 + ["second"] * 20
    assert len({message.message_id for message in messages}) == 40


def test_converts_kafka_records_to_messages(spark):
    records_df = spark.range(2).select(
        col("id").cast("int").alias("partition"),
        lit(7).alias("offset"),
        timestamp_seconds(lit(86_400)).alias("timestamp"),
        lit("見本").cast("binary").alias("value"),
    )
    assert kafka_records_to_messages(records_df).collect() == [
        (7, parse_timestamp("1970-01-02"), "見本"),
        (2**48 + 7, parse_timestamp("1970-01-02"), "見本"),
    ]
