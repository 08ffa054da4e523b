"""Chunked ordered work gives the same answer as one pass per group."""

import datetime as dt
import random

from hydrocast.operators.cruises import station_visit_groups


def brute_visits(events, gap_hours):
    out = []
    by_station = {}
    for st, obs, t in sorted(set(events), key=lambda e: (e[0], e[2], e[1])):
        by_station.setdefault(st, []).append((t, obs))
    for st, evs in by_station.items():
        cur = [evs[0]]
        for prev, e in zip(evs, evs[1:]):
            if (e[0] - prev[0]).total_seconds() / 3600 > gap_hours:
                out.append((st, cur))
                cur = []
            cur.append(e)
        out.append((st, cur))
    return sorted(
        (st, v[0][0], v[-1][0], len(v), len({o.split("_")[0] for _, o in v})) for st, v in out
    )


def test_visits_across_chunks_of_a_hot_station(spark):
    rng = random.Random(7)
    base = dt.datetime(1990, 1, 1)
    events = []
    # One station holds most events, so its chain crosses many range chunks.
    for i in range(600):
        st = "A03" if i % 5 else rng.choice(["A01", "A11", "A20"])
        t = base + dt.timedelta(hours=rng.choice([0, 3, 6, 11, 12, 13, 30]) + 13 * i)
        events.append((st, f"C{rng.randint(1, 9)}_{st}", t))
    events += events[:20]  # repeated events count once
    df = spark.createDataFrame(events, "station string, observation_id string, line_time timestamp_ntz")
    got = sorted(tuple(r) for r in station_visit_groups(df.repartition(5)).collect())
    assert got == brute_visits(events, 12.0)
