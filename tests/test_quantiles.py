"""Approximate call-length percentiles stay within the allowed rank error of the exact ones."""

from __future__ import annotations

import math
from collections import defaultdict

from starmend.plans import queries as Q
from tests.conftest import duck



def _brute_force(folder):
    from starmend.plans.sql import STAR

    con = duck(folder)
    sql = (
        "WITH " + STAR + """
        SELECT c.contact_center_name, f.call_duration_minutes
        FROM repaired f JOIN contact_centers_replayed c ON f.contact_center_id = c.contact_center_id
        WHERE c.contact_center_name IS NOT NULL AND lower(f.channel) = 'phone' AND f.call_duration_minutes IS NOT NULL"""
    )
    values = defaultdict(list)
    for name, minutes in con.execute(sql).fetchall():
        values[name].append(minutes)
    return {k: sorted(v) for k, v in values.items()}


def test_quantiles_within_rank_error(spark, odd_dir):
    exact = _brute_force(odd_dir)
    got = {r["contact_center_name"]: r for r in Q.call_duration_quantiles(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    for name, vals in exact.items():
        n = len(vals)
        assert got[name]["phone_calls"] == n
        for q, col in ((0.5, "p50_minutes"), (0.9, "p90_minutes"), (0.99, "p99_minutes")):
            v = got[name][col]
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (name, col, v)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (name, col, v, target)
