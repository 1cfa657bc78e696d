"""However messages are split into batches, and wherever a job crashes, its table ends the same."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.builders import (
    parse_timestamp,
    make_df,
    make_invoice_line,
    make_invoice_lines_df,
    payload,
)
from tests.compare import assert_same_rows, parametrize_query_results, run_sql_as_dicts
from tillworks.errors import JobError, MissingInputError
from tillworks.ml.serving import score_requests
from tillworks.operators import sales
from tillworks.operators.events import decode_orders
from tillworks.plans.gold import reconcile_live_totals
from tillworks.plans.training import train_churn_model
from tillworks.queries import live
from tillworks.queries.inputs import silver_lake
from tillworks.schemas import LINE_COLUMNS, MESSAGE_SCHEMA, REQUEST_SCHEMA
from tillworks.sources.extracts import read_extract
from tillworks.sources.lakehouse import Lakehouse
from tillworks.sources.topics import FileTopic, stream_parquet
from tillworks.streaming import aggregates, jobs, live_tables
from tillworks.streaming.runner import CATCH_UP, await_queries

NOON = parse_timestamp("2025-11-24 12:00")


def delete_last_commit(lake, job: str = "*") -> None:
    """Leave the checkpoint as a crash does that comes after a batch's output is written."""
    commits = Path(lake.root).glob(f"checkpoints/{job}/commits/[0-9]*")
    last = max(commits, key=lambda path: int(path.name))
    last.unlink()
    last.with_name(f".{last.name}.crc").unlink(missing_ok=True)


def make_restart_query(name: str, start, read):
    """A query that runs a job on half of the messages, crashes it, and resumes it on the rest."""

    def query(spark, data_dir):
        lake = silver_lake(spark, data_dir)
        messages = read_extract(spark, data_dir, "live_orders")
        topic = FileTopic(spark, f"{lake.root}/topic")
        for half in (0, 1):
            topic.messages.append(messages.filter(col("message_id") % 2 == half))
            await_queries(start(lake, decode_orders(topic.stream()), data_dir))
            delete_last_commit(lake)
        return read(lake)

    query.__name__ = name
    return query


def make_job_restart_query(start, read):
    def catch_up(lake, orders, _):
        return start(lake, orders, interval=CATCH_UP)

    return make_restart_query(start.__name__, catch_up, read)


def make_table_restart_query(live_table, *extracts: str):
    def start(lake, orders, data_dir):
        tables = (read_extract(lake.spark, data_dir, name) for name in extracts)
        return live_table.start(lake, orders, *tables, interval=CATCH_UP)

    def read(lake):
        return live_table.table(lake).read().drop("streamed")

    return make_restart_query(live_table.name, start, read)


# With as few invoices as the odd rows have, the estimated order counts are exact.
JOBS = {
    make_table_restart_query(live_tables.DAILY_METRICS): live.EXACT_DAILY_METRICS_SQL,
    make_table_restart_query(live_tables.INVOICE_TOTALS): live.LIVE_INVOICE_TOTALS_SQL,
    make_table_restart_query(live_tables.ARRIVAL_LAG): live.STREAM_LAG_SLA_SQL,
    make_table_restart_query(
        live_tables.CATEGORY_REVENUE, "product_catalog"
    ): live.LIVE_CATEGORY_REVENUE_SQL,
    make_job_restart_query(
        jobs.start_order_metrics, lambda lake: jobs.order_metrics_table(lake).read()
    ): live.EXACT_ORDER_METRICS_SQL,
    make_job_restart_query(
        jobs.start_order_decoding, lambda lake: jobs.decoded_orders_table(lake).read()
    ): live.ORDER_STREAM_PARSE_SQL,
    make_job_restart_query(
        jobs.start_order_dedup,
        lambda lake: jobs.unique_orders_table(lake).read().drop("seen_on"),
    ): live.LIVE_ORDER_DEDUP_SQL,
    make_job_restart_query(
        jobs.start_silver_feed,
        lambda lake: lake.silver.lines_with_stream().drop("ingested_at"),
    ): live.STREAM_TO_SILVER_SQL,
    make_job_restart_query(
        live_tables.CUSTOMER_FEATURES.start, jobs.current_customer_features
    ): live.LIVE_CUSTOMER_RFM_SQL,
}


@parametrize_query_results(*JOBS, on=["odd"])
def test_a_crashed_job_resumes_without_losing_or_recounting_messages(result):
    result.assert_matches(
        next(sql for job, sql in JOBS.items() if job.__name__ == result.name)
    )


@pytest.fixture
def topic(spark, tmp_path):
    return FileTopic(spark, str(tmp_path / "topic"))


def send_messages(topic, *times: str) -> None:
    messages = (
        {"payload": payload(invoicedate=f"2025-11-24 {time}:00")} for time in times
    )
    topic.messages.append(
        make_df(topic.messages.spark, MESSAGE_SCHEMA, messages).coalesce(1)
    )


def test_running_totals_are_refreshed_and_count_a_message_twelve_hours_late(
    lake, topic
):
    send_messages(topic)
    query = jobs.start_order_metrics(
        lake, decode_orders(topic.stream()), "100 milliseconds"
    )
    try:
        for count, time in enumerate(["12:00", "13:00", "01:00"], start=1):
            send_messages(topic, time)
            query.processAllAvailable()
            assert jobs.order_metrics_table(lake).read().collect() == [
                (1, 10.0 * count, 2 * count)
            ]
        assert query.isActive
    finally:
        query.stop()


def test_windows_past_the_allowed_lateness_keep_no_state(lake, topic):
    for times in (["10:00", "11:55", "12:00"], ["10:01", "11:50"]):
        send_messages(topic, *times)
        orders = decode_orders(topic.stream())
        query = live_tables.ORDER_VOLUME.start(lake, orders, interval=CATCH_UP)
        await_queries(query)
    counts = {"10:00": 1, "11:50": 2, "12:00": 1}
    assert_same_rows(
        live_tables.ORDER_VOLUME.table(lake).read(),
        [
            (parse_timestamp(f"2025-11-24 {time}"), count, 10.0 * count)
            for time, count in counts.items()
        ],
    )
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_requests_are_not_read_without_a_saved_model(spark, lake, tmp_path):
    with pytest.raises(MissingInputError):
        jobs.start_prediction_serving(
            lake, stream_parquet(spark, str(tmp_path), REQUEST_SCHEMA)
        )


def read_state_store(lake, job: str, operator: int = 0):
    reader = lake.spark.read.format("statestore").option("operatorId", operator)
    return reader.load(lake.checkpoint_path(job))


def test_a_backlog_of_unordered_files_loses_no_message_in_small_batches(
    spark, lake, tmp_path
):
    topic = FileTopic(spark, str(tmp_path / "topic"), batch_bytes=1)
    for time in ("14:00", "12:00", "10:00", "08:00"):
        send_messages(topic, time)
    query = jobs.start_order_volume(lake, topic, "100 milliseconds")
    try:
        assert len(list(Path(lake.root).glob("checkpoints/*/commits/[0-9]*"))) >= 4
        for time in ("15:00", "15:01", "09:00"):
            send_messages(topic, time)
            query.processAllAvailable()
    finally:
        query.stop()
    windows = live_tables.ORDER_VOLUME.table(lake).read().collect()
    counts = {row.window_start.hour: row.line_count for row in windows}
    assert counts == {8: 1, 10: 1, 12: 1, 14: 1, 15: 2}
    assert read_state_store(lake, live_tables.ORDER_VOLUME.name).count() == 1


def test_a_replay_with_crashes_counts_every_punctual_message(
    spark, lake, topic, data_dirs
):
    archive = read_extract(spark, data_dirs["sample"], "live_orders").repartition(5)
    batches = 0
    for _ in topic.replay(archive, batch_messages=archive.count() // 4 + 1):
        volume = live_tables.ORDER_VOLUME.catch_up(
            lake, decode_orders(topic.stream(bounded=False))
        )
        delete_last_commit(lake)
        batches += 1
    assert batches == 4
    counts = dict(volume.select("window_start", "line_count").collect())
    for window in run_sql_as_dicts(live.ORDER_VOLUME_BOUNDS_SQL, data_dirs["sample"]):
        counted = counts.pop(window["window_start"], 0)
        assert window["least_lines"] <= counted <= window["most_lines"]
    assert not counts


def test_a_late_message_does_not_undo_the_batchs_correction(spark, lake, topic):
    def streamed() -> tuple:
        send_messages(topic, "10:00")
        (day,) = live_tables.DAILY_METRICS.catch_up(
            lake, decode_orders(topic.stream())
        ).collect()
        return day.live_revenue_today, day.streamed.live_revenue_today

    assert [streamed(), streamed()] == [(10.0, 10.0), (20.0, 20.0)]
    for price, seen in ((250.0, 30.0), (300.0, 40.0)):
        reconcile_live_totals(
            lake,
            sales.daily_totals(
                make_invoice_lines_df(spark, [make_invoice_line(price=price)])
            ),
        )
        assert streamed() == (2 * price, seen)


def test_customer_features_keep_no_history_in_their_state(spark, lake, topic):
    history = make_invoice_lines_df(
        spark,
        [make_invoice_line(invoice_id=str(number)) for number in range(1000, 1500)],
    )
    lake = Lakehouse(spark, lake.root, history)
    for invoices, frequency, monetary in (
        (["1001", "9"], 501, 5020.0),
        (["9", "8"], 502, 5040.0),
    ):
        messages = ({"payload": payload(invoice=invoice)} for invoice in invoices)
        topic.messages.append(make_df(spark, MESSAGE_SCHEMA, messages))
        features = live_tables.CUSTOMER_FEATURES.catch_up(
            lake, decode_orders(topic.stream())
        )
        assert features.select("frequency", "monetary").collect() == [
            (frequency, monetary)
        ]
    held = read_state_store(lake, live_tables.CUSTOMER_FEATURES.name).select(
        "key.invoice_id"
    )
    assert_same_rows(held, zip([None, "1001", "8", "9"]))


def test_an_appended_table_is_not_carried_on_without_its_checkpoint(spark, lake, topic):
    totals = live_tables.INVOICE_TOTALS
    totals.table(lake).upsert(
        make_df(spark, totals.schema, [{"invoice_id": "1"}]), batch=7
    )
    send_messages(topic, "10:00")
    with pytest.raises(JobError, match="no checkpoint"):
        totals.catch_up(lake, decode_orders(topic.stream()))


def test_deduplication_remembers_a_long_line_by_a_short_key(spark, lake, topic):
    for price in (0.0, -0.0):
        message = {
            "payload": payload(description="x" * 5000, price=price),
            "arrived_at": NOON,
        }
        topic.messages.append(make_df(spark, MESSAGE_SCHEMA, [message]))
        await_queries(
            jobs.start_order_dedup(lake, decode_orders(topic.stream()), CATCH_UP)
        )
    table = jobs.unique_orders_table(lake)
    assert (table.read().count(), table.partition_values()) == (1, [str(NOON.date())])
    for operator in (0, 1):
        (entry,) = read_state_store(lake, "unique_orders", operator).collect()
        assert len(entry.key.digest) == 32 and "xxxx" not in repr(entry)


def get_shuffled_columns(query) -> list[set[str]]:
    """The columns that crossed each shuffle of a query's last batch, from source to sink."""
    node = query._jsq.streamingQuery().lastExecution().executedPlan()
    found = []
    while node.children().nonEmpty():
        if node.nodeName() == "Exchange":
            found.insert(0, set(node.schema().fieldNames()))
        node = node.children().head()
    return found


def test_deduplication_shuffles_a_digest_only_once_even_after_a_resize(
    lake, topic, configure
):
    for partitions in ("4", "3"):
        configure("spark.sql.shuffle.partitions", partitions)
        send_messages(topic, "10:00")
        await_queries(
            query := jobs.start_order_dedup(
                lake, decode_orders(topic.stream()), CATCH_UP
            )
        )
        carried = [names - set(LINE_COLUMNS) for names in get_shuffled_columns(query)]
        assert carried == [{"seen_on", "salt"}, {"seen_on", "digest"}]
    assert jobs.unique_orders_table(lake).read().count() == 1


def test_deduplication_takes_null_for_a_value_of_its_own(spark, lake, topic):
    # Made-up messages with missing fields, and two that are no orders.
    kept = [
        payload(),
        payload(description=None),
        payload(description=""),
        payload(price=None),
    ]
    sent = [*kept, payload(invoice=None), payload(invoicedate=None), "{", None] * 3
    messages = (
        {"message_id": number % 5, "payload": text} for number, text in enumerate(sent)
    )
    topic.messages.append(make_df(spark, MESSAGE_SCHEMA, messages))
    await_queries(jobs.start_order_dedup(lake, decode_orders(topic.stream()), CATCH_UP))
    assert_same_rows(
        jobs.unique_orders_table(lake).read().select("description", "revenue"),
        [("mug", 10.0), (None, 10.0), ("", 10.0), ("mug", None)],
    )


def test_crashed_serving_answers_and_counts_each_request_once(
    spark, data_dirs, tmp_path
):
    lake = silver_lake(spark, data_dirs["odd"])
    folder = str(tmp_path / "requests")
    requests = read_extract(spark, data_dirs["odd"], "predict_requests")
    responses = score_requests(train_churn_model(lake).model, requests)
    for half in (0, 1):
        requests.filter(col("request_id") % 2 == half).write.parquet(
            folder, mode="append"
        )
        await_queries(
            jobs.start_prediction_serving(
                lake, stream_parquet(spark, folder, REQUEST_SCHEMA), CATCH_UP
            )
        )
        await_queries(jobs.start_serving_metrics(lake, CATCH_UP))
        for job in ("prediction_responses", live_tables.SERVING_METRICS.name):
            delete_last_commit(lake, job)
    assert_same_rows(jobs.responses_table(lake).read(), responses.collect())
    figures = live_tables.SERVING_METRICS.table(lake).read()
    assert_same_rows(figures, aggregates.serving_figures(responses).collect())
