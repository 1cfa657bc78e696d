"""Tests that queries with an exact SQL equivalent match their reference SQL."""

import inspect
import json

from tests.compare import UNSCALABLE_OPERATORS, parametrize_query_results
from tillworks.queries import ingestion
from tillworks.queries.catalog import all_queries
from tillworks.schemas import HEADER, LINE_COLUMNS, RAW_FIELDS

REFERENCE_SQL = {
    name: sql
    for name, query in all_queries().items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@parametrize_query_results(
    *map(all_queries().get, REFERENCE_SQL), on=("sample", "odd", "empty")
)
def test_query_matches_reference_sql(result):
    result.assert_matches(REFERENCE_SQL[result.name])
    assert not [
        operator for operator in UNSCALABLE_OPERATORS if operator in result.plan
    ]


@parametrize_query_results(ingestion.bronze_to_silver)
def test_silver_has_conformed_lines_with_single_ingestion_timestamp(result):
    result.assert_matches_on([*LINE_COLUMNS, "revenue"], ingestion.CONFORMED_LINES_SQL)
    (ingested_at,) = {row.ingested_at for row in result.rows}
    assert ingested_at is not None


@parametrize_query_results(ingestion.order_event_publish)
def test_published_events_decode_to_the_landed_values(result):
    result.assert_matches_on(RAW_FIELDS, ingestion.PUBLISHED_VALUES_SQL)
    for row in result.rows:
        assert list(json.loads(row.payload).items()) == list(zip(HEADER, row[1:]))
