"""Compare global ranks and running aggregates over multiple partitions with plain Python."""

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import col, desc

from tests.compare import get_physical_plan
from tillworks.operators import ordering
from tillworks.sources.frames import create_local_dataframe

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.mark.parametrize("common", [5, None])
def test_rank_handles_ties_spanning_partitions(spark, common):
    rng = Random(3)
    values = [rng.choice([common] * 4 + [None, rng.randrange(12)]) for _ in range(300)]
    df = create_local_dataframe(spark, enumerate(values), "id int, value bigint")
    ranked_df = ordering.with_descending_rank(df, "rank", col("value"), "id")

    def expected_rank(value):
        return 1 + sum(
            other is not None and (value is None or other > value) for other in values
        )

    assert sorted(ranked_df.collect()) == [
        (n, value, expected_rank(value)) for n, value in enumerate(values)
    ]
    plan = get_physical_plan(ranked_df)
    assert "SinglePartition" not in plan and "hashpartitioning" not in plan


def test_running_aggregates_accumulate_across_partitions(spark):
    values = Random(4).choices(range(-50, 1000), k=200)
    df = create_local_dataframe(spark, enumerate(values), "id int, value bigint")
    prefix_max_rows = sorted(
        ordering.with_prefix_max(df, "before", "value", ["id"]).collect()
    )
    assert [row.before for row in prefix_max_rows] == [
        None,
        *accumulate(values[:-1], max),
    ]
    prefix_sum_rows = sorted(
        ordering.with_prefix_sum(df, "before", "value", ["id"]).collect()
    )
    assert [row.before for row in prefix_sum_rows] == [0, *accumulate(values[:-1])]


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("big", col("id") > 1)
    top_df = ordering.top_n_per_group(df, ["big"], [desc("id")], 3)
    assert "row_number(), 3, Partial" in get_physical_plan(top_df)
    assert {row.id: row.place for row in top_df.collect()} == {
        1: 1,
        0: 2,
        99: 1,
        98: 2,
        97: 3,
    }
