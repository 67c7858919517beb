"""Property checks of the ride-share grouping against a brute-force version
on small random trip tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orchard.plans import trips as plan

EPOCH = dt.datetime(1970, 1, 1)
ZONES = [(1, "Queens", "Z1"), (2, "Bronx", "Z2"), (3, None, "Z3")]

# Pickups near five-minute boundaries (exact halves included), passengers
# with nulls and zeros, zones partly unlisted, amounts with nulls.
trip = st.tuples(
    st.integers(min_value=-3, max_value=3).map(lambda k: k * 150)
    | st.integers(min_value=-2000, max_value=2000),
    st.sampled_from([None, 0, 1, 2, 3, 5]),
    st.sampled_from([1, 2, 3, 999]),
    st.one_of(st.none(), st.floats(min_value=-50, max_value=200, allow_nan=False).map(lambda x: round(x, 2))),
)


def brute_force(rows, base: dt.datetime):
    groups = defaultdict(lambda: [0, 0.0, False])
    listed = {z[0]: z for z in ZONES}
    for offset, passengers, zone, amount in rows:
        if passengers is None or passengers >= 3 or zone not in listed:
            continue
        secs = (base - EPOCH).total_seconds() + offset
        q = secs / 300
        mark = int(math.floor(q + 0.5)) if q >= 0 else -int(math.floor(-q + 0.5))
        key = (EPOCH + dt.timedelta(seconds=mark * 300), zone)
        g = groups[key]
        g[0] += 1
        if amount is not None:
            g[1] += amount
            g[2] = True
    return sorted(
        (k[0], k[1], listed[k[1]][1], listed[k[1]][2], n, round(s, 6) if seen else None)
        for k, (n, s, seen) in groups.items()
    )


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(trip, max_size=40), parts=st.integers(min_value=1, max_value=5))
def test_ride_share_groups_match_brute_force(spark, rows, parts):
    base = dt.datetime(2026, 4, 2, 10, 0, 0)
    data = [(base + dt.timedelta(seconds=o), p, z, a) for o, p, z, a in rows]
    trips = spark.createDataFrame(data, "pickup_ts timestamp_ntz, passengers int, pickup_zone int, total_amount double")
    zones = spark.createDataFrame(ZONES, "zone_id int, borough string, zone string")
    got = sorted(
        (r.approximate_datetime, r.pickup_zone, r.borough, r.zone, r.total_trips,
         None if r.total_amount is None else round(r.total_amount, 6))
        for r in plan.ride_share_groups(trips.repartition(parts), zones).collect()
    )
    assert got == brute_force(rows, base)


key_value = st.sampled_from([None, "a", "b"])
key_row = st.tuples(st.sampled_from(["alpha", "beta"]), key_value, key_value, key_value, key_value)


def _eq(a, b):
    return a is not None and b is not None and a == b


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(source=st.lists(key_row, max_size=25), target=st.lists(key_row, max_size=25))
def test_partial_key_join_matches_brute_force(spark, source, target):
    from orchard.operators.joins import join_partial_key

    keys = ["k1", "k2", "k3", "k4"]
    schema = "channel string, k1 string, k2 string, k3 string, k4 string"
    got = sorted(
        (tuple(r) for r in join_partial_key(
            spark.createDataFrame(source, schema), spark.createDataFrame(target, schema), keys, on=["channel"]
        ).select("s_channel", *[f"s_{k}" for k in keys], *[f"t_{k}" for k in keys]).collect()),
        key=repr,
    )
    want = []
    for s in source:
        for t in target:
            if s[0] != t[0]:
                continue
            every = all(_eq(s[i], t[i]) for i in range(1, 5))
            head = _eq(s[1], t[1]) and _eq(s[2], t[2]) and s[3] is None and s[4] is None
            tail = s[1] is None and all(_eq(s[i], t[i]) for i in range(2, 5))
            if every or head or tail:
                want.append((s[0], *s[1:], *t[1:]))
    assert got == sorted(want, key=repr)
