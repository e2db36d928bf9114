"""Property test: the bucketed as-of join equals a brute-force scan on random inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventcast.operators.asof import asof_latest

BASE = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
KEYS = ["a", "b", "hot"]

facts_st = st.lists(st.tuples(st.sampled_from(KEYS), st.integers(0, 5 * 24 * 60), st.integers(0, 3),
                              st.one_of(st.none(), st.integers(1, 99))), max_size=60)
probes_st = st.lists(st.tuples(st.sampled_from(KEYS + ["none"]), st.integers(-60, 6 * 24 * 60)),
                     min_size=1, max_size=12, unique=True)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(facts=facts_st, probes=probes_st, bucket=st.sampled_from([600, 3600, 86400]))
def test_asof_matches_brute_force(spark, facts, probes, bucket):
    # Facts: (key, minute, tie-break, value); the value is carried only when present.
    fdf = spark.createDataFrame(
        [(k, BASE + dt.timedelta(minutes=m), o, v) for k, m, o, v in facts],
        "k string, t timestamp, o int, v int")
    pdf = spark.createDataFrame([(k, BASE + dt.timedelta(minutes=m)) for k, m in probes],
                                "k string, at timestamp")
    got = asof_latest(pdf, fdf, "k", F.col("at"), F.col("t"),
                      {"last": (F.struct("t", "o"), None), "priced": (F.col("v"), F.col("v").isNotNull())},
                      fact_order=[F.col("o")], bucket_seconds=bucket)
    rows = {(r.k, r.at): r for r in got.collect()}
    assert len(rows) == len(probes)
    for k, m in probes:
        at = BASE + dt.timedelta(minutes=m)
        cands = sorted((f for f in facts if f[0] == k and f[1] <= m), key=lambda f: (f[1], f[2]))
        r = rows[(k, at.replace(tzinfo=None))]
        if cands:
            assert (r.last.o, r.last.t) == (cands[-1][2], (BASE + dt.timedelta(minutes=cands[-1][1])).replace(tzinfo=None))
        else:
            assert r.last is None
        priced = [f for f in cands if f[3] is not None]
        if priced:
            # Among equal (time, tie-break) facts any copy may win; their values are compared as a set.
            top = (priced[-1][1], priced[-1][2])
            assert r.priced in {f[3] for f in priced if (f[1], f[2]) == top}
        else:
            assert r.priced is None
