"""Compare SCD Type 2 history and identity clusters with brute-force results."""

from datetime import timedelta
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from random import Random

from tests.builders import parse_timestamp, make_df
from tests.compare import assert_same_rows
from tillworks.operators import history
from tillworks.operators.graph import connected_components
from tillworks.operators.identity import identity_clusters
from tillworks.schemas import ACCOUNT_SCHEMA
from tillworks.sources.frames import materialize, create_local_dataframe

OBSERVATION_SCHEMA = (
    "customer_id string, observed_at timestamp_ntz, precedence int, country string"
)
START = parse_timestamp("2025-03-08 20:00")


def expected_scd2_versions(observations):
    for customer_id, customer_rows in groupby(sorted(observations), itemgetter(0)):
        country_by_time = {
            observed_at: country for _, observed_at, _, country in customer_rows
        }
        starts = [
            next(run) for _, run in groupby(country_by_time.items(), itemgetter(1))
        ]
        ends = [start for start, _ in starts[1:]] + [None]
        for version, ((start, country), end) in enumerate(zip(starts, ends), start=1):
            yield customer_id, version, country, start, end, end is None


def random_observations() -> list[tuple]:
    rng, observations = Random(5), []
    for customer_id, (count, change_probability) in enumerate(
        [(1, 0), (9, 0.5), (300, 0.03), (300, 0.9)]
    ):
        country = None
        for precedence, minute in enumerate(sorted(rng.choices(range(1500), k=count))):
            if rng.random() < change_probability:
                country = rng.choice(["Norland", "Sudia", None])
            observed_at = START + timedelta(minutes=minute)
            observations.append((str(customer_id), observed_at, -precedence, country))
    return observations


def test_scd2_versions_across_partitions_match_sequential_reference(
    spark, many_partitions
):
    observations = random_observations()
    versions_df = history.build_scd2_versions(
        create_local_dataframe(spark, observations, OBSERVATION_SCHEMA)
    )
    assert_same_rows(versions_df, expected_scd2_versions(observations))


def test_observation_burst_spans_all_partitions_and_reduces_to_changes(
    spark, many_partitions
):
    burst = [
        ("7", START + timedelta(microseconds=n), 0, "ab"[n > 1500]) for n in range(4000)
    ]
    changes = history.get_changes_per_slice(
        create_local_dataframe(spark, burst, OBSERVATION_SCHEMA)
    ).collect()
    assert {row.slice for row in changes} == {0, 1, 2, 3}
    assert len(changes) <= 5


def test_incremental_rebuild_needs_no_observations_before_earliest_new_one(
    spark, many_partitions
):
    observations = random_observations()
    since = START + timedelta(minutes=700)
    recent_rows = [
        observation for observation in observations if observation[1] >= since
    ]
    new_rows = recent_rows[::3]
    existing_df = create_local_dataframe(
        spark, set(observations) - set(new_rows), OBSERVATION_SCHEMA
    )
    rebuilt_df = history.rebuild_affected_versions(
        materialize(history.build_scd2_versions(existing_df)),
        create_local_dataframe(spark, recent_rows, OBSERVATION_SCHEMA),
        history.earliest_observations(
            create_local_dataframe(spark, new_rows, OBSERVATION_SCHEMA)
        ),
    )
    affected_customers = {observation[0] for observation in new_rows}
    assert_same_rows(
        rebuilt_df,
        (
            row
            for row in expected_scd2_versions(observations)
            if row[0] in affected_customers
        ),
    )


def test_connected_components_keeps_only_final_checkpoint(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("step-*"))
    roots_df = connected_components(
        spark.range(1, 40).selectExpr("id AS high", "id - 1 AS low")
    )
    assert_same_rows(roots_df, ((node, 0) for node in range(1, 40)))
    assert len(set(checkpoint_dir.glob("step-*")) - existing_checkpoints) == 1


def test_transitive_chain_and_shared_phone_each_form_one_cluster(spark):
    # The email addresses and phone numbers are synthetic.
    chain_ids = [f"c{number:03}" for number in Random(6).sample(range(120), 120)]
    accounts = [
        {
            "customer_id": customer_id,
            "email": f"p{n // 2}@mail.example",
            "phone": f"1-{(n + 1) // 2}",
        }
        for n, customer_id in enumerate(chain_ids)
    ]
    shared_phone_ids = [f"o{number:03}" for number in range(200)]
    accounts += [
        {"customer_id": customer_id, "email": " ", "phone": "(555) 00"}
        for customer_id in shared_phone_ids
    ]
    accounts += [
        {"customer_id": customer_id, "email": " ", "phone": "n/a"}
        for customer_id in "xy"
    ]
    assert_same_rows(
        identity_clusters(make_df(spark, ACCOUNT_SCHEMA, accounts)),
        [(customer_id, "c000", 120) for customer_id in chain_ids]
        + [(customer_id, "o000", 200) for customer_id in shared_phone_ids]
        + [("x", "x", 1), ("y", "y", 1)],
    )
