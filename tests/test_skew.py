"""A key holding a third of all rows: shuffle joins split by adaptive execution still give exact results."""

from __future__ import annotations

from collections import Counter

import pytest

from starmend.operators.changes import replay
from starmend.operators.integrity import repair_foreign_keys
from starmend.schema import CONTACT_CENTERS
from tests.test_replay_property import CHANGES, SNAP, model

SKEW_CONF = {
    "starmend.broadcast.maxBytes": "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def splitting(spark):
    """The session, set to broadcast nothing and to split joins at tiny sizes."""
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def collected(df) -> tuple[Counter, str]:
    """The rows, and the plan as it was run."""
    return Counter(tuple(r) for r in df.collect()), df._jdf.queryExecution().executedPlan().toString()


def test_hot_keys_split_and_exact(splitting):
    n = 9000
    # Made-up rows for the test: a third null keys, a third one hot key, the rest unique.
    snapshot = [(None if i % 3 == 0 else ("HOT" if i % 3 == 1 else f"K{i}"), f"name{i % 7}", f"loc{i % 5}") for i in range(n)]
    files = ["t_delta_202601.csv", "t_delta_202602.csv"]
    changes = [(None, f"n{i}", "x", "add" if i % 2 else "update", files[0]) for i in range(900)]
    changes += [("HOT", f"h{i}", "y", "update", files[1]) for i in range(900)]
    changes += [(f"K{i}", None, None, "delete", files[1]) for i in range(2, n, 30)]
    snap = splitting.createDataFrame(snapshot, SNAP).repartition(8)
    ch = splitting.createDataFrame(changes, CHANGES).repartition(8)
    got, plan = collected(replay(snap, ch, CONTACT_CENTERS))
    assert got == model(snapshot, changes)
    assert "SortMergeJoin(skew=true)" in plan


def test_hot_reference_splits_and_is_repaired_exactly(splitting):
    # Made-up rows for the test: a third of the references name one agent, half of the others are dangling.
    fact = [(i, "HOT" if i % 3 == 0 else f"A{i}") for i in range(9000)]
    agents = [("HOT",), ("HOT",), (None,), *((f"A{i}",) for i in range(0, 9000, 2))]
    rows = splitting.createDataFrame(fact, "interaction_id long, agent_id string").repartition(8)
    dimension = splitting.createDataFrame(agents, "agent_id string").repartition(8)
    got, plan = collected(repair_foreign_keys(rows, [("agent_id", dimension, "agent_id")]))
    assert got == Counter((i, a if a == "HOT" or i % 2 == 0 else "Unknown") for i, a in fact)
    assert "SortMergeJoin(skew=true)" in plan
