"""Build and test SQL models: named SELECT statements materialized as tables or views."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame

from tillworks.operators.quality import run_key_tests
from tillworks.sources.lakehouse import Lakehouse


@dataclass(frozen=True)
class SqlModel:
    """A SELECT over sources and the upstream models in `depends_on`, with `:name` parameters.

    If `stored` is true, the model is a gold table overwritten on each build; otherwise it is a
    view. If `key` is set, that column gets uniqueness and not-null tests.
    """

    name: str
    sql: str
    stored: bool = False
    depends_on: Sequence[str] = ()
    key: str | None = None


CUSTOMER_ID_MODELS = (
    SqlModel(
        "customer_ids",
        """
        WITH ids AS (
            SELECT customer_id AS id FROM crm_customers
            UNION ALL
            SELECT customer_id FROM customer_updates
        )
        SELECT id FROM ids WHERE id IS NOT NULL
        """,
        stored=True,
        key="id",
    ),
    SqlModel(
        "key_account",
        "SELECT id FROM customer_ids WHERE id = :key_account",
        depends_on=["customer_ids"],
        key="id",
    ),
)


def load_models(path: str) -> list[SqlModel]:
    """Load models from a local TOML file with one table of `SqlModel` fields per model name."""
    with open(path, "rb") as file:
        return [SqlModel(name, **fields) for name, fields in tomllib.load(file).items()]


def build_models(
    lake: Lakehouse,
    models: Sequence[SqlModel],
    sources: Mapping[str, DataFrame],
    parameters: Mapping[str, object] | None = None,
) -> None:
    """Build the models in dependency order and register each as a temp view under its name."""
    models_by_name = {model.name: model for model in models}
    build_order = list(
        TopologicalSorter({m.name: m.depends_on for m in models}).static_order()
    )
    if missing_models := sorted(set(build_order) - set(models_by_name)):
        raise ValueError(f"models depend on {missing_models}, which are not defined")
    for name, df in sources.items():
        df.createOrReplaceTempView(name)
    for model in map(models_by_name.get, build_order):
        df = lake.spark.sql(model.sql, args=dict(parameters or {}))
        if model.stored:
            df = lake.gold(model.name).replace(df)
        df.createOrReplaceTempView(model.name)


def check_models(lake: Lakehouse, models: Sequence[SqlModel]) -> DataFrame:
    """Run not-null and uniqueness tests on the built models' keys, continuing past failures."""
    key_dfs = {m.name: lake.spark.table(m.name).select(m.key) for m in models if m.key}
    return run_key_tests(key_dfs).withColumnRenamed("checked_column", "model")
