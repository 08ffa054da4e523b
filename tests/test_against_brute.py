"""Derived queries against plain pandas/numpy versions built from the row-by-row rules.

Runs on the small ``odd`` tables (nulls, repeated rows, repeated keys).
"""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

import brute
from hydrocast import jobs
from hydrocast.sources import tables

STD = [10.0, 50.0, 100.0, 200.0, 500.0, 1000.0]


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    return path if os.path.isdir(path) else os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def built(spark, odd_dir):
    rows = [tuple(r) for r in tables.ctd_lines(spark, odd_dir).collect()]
    b = brute.build(rows)
    b["rows"] = rows
    b["facts_df"] = pd.DataFrame(b["facts"])
    b["dims_df"] = pd.DataFrame(list(b["dims"].values()))
    return b


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def same(a, b, tol=1e-7):
    a, b = norm(a), norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def compare(spark_df, expected, keys, tol=1e-7):
    got = [r.asDict() for r in spark_df.collect()]
    exp = expected.to_dict("records") if isinstance(expected, pd.DataFrame) else list(expected)
    cols = list(exp[0].keys()) if exp else []

    def gk(r):
        return tuple(str(norm(r[k])) for k in keys)

    gmap = {gk(r): r for r in got}
    emap = {gk(r): r for r in exp}
    assert len(gmap) == len(got), "duplicate keys in result"
    assert set(gmap) == set(emap), (sorted(set(gmap) - set(emap))[:5], sorted(set(emap) - set(gmap))[:5])
    for k, e in emap.items():
        g = gmap[k]
        for c in cols:
            assert same(g[c], e[c], tol), (k, c, g[c], e[c])


def groups(facts, key):
    out = defaultdict(list)
    for f in facts:
        out[key(f)].append(f)
    return out


def test_counts(spark, odd_dir, built):
    kinds = Counter(brute.kind(r[2]) for r in built["rows"])
    summary = {r.name: r.value for r in jobs.load_summary(spark, odd_dir).collect()}
    assert summary["lines_read"] == len(built["rows"])
    assert summary["blank_lines"] == kinds["blank"]
    assert summary["header_lines"] == kinds["header"]
    assert summary["record_lines"] == kinds["record"]
    assert summary["quarantined_lines"] == len(built["quarantine"])
    assert summary["rows_fact_profiles"] == len(built["facts"])
    assert summary["rows_dim_observations"] == len(built["dims"])
    assert summary["blank_lines"] + summary["header_lines"] + summary["record_lines"] == summary["lines_read"]


def test_cast_summary(spark, odd_dir, built):
    exp = []
    for obs, rows in groups(built["facts"], lambda f: f["observation_id"]).items():
        ps = [r["pressure"] for r in rows if r["pressure"] is not None]
        with_t = [r for r in rows if r["pressure"] is not None and r["temperature"] is not None]
        surf = None
        if with_t:
            p0 = min(r["pressure"] for r in with_t)
            vals = [r["temperature"] for r in with_t if r["pressure"] == p0]
            surf = sum(vals) / len(vals)
        exp.append(dict(observation_id=obs, records=len(rows), levels=len(set(ps)),
                        min_pressure=min(ps) if ps else None, max_pressure=max(ps) if ps else None,
                        surface_temperature=surf))
    compare(jobs.cast_summary(spark, odd_dir), exp, ["observation_id"])


def levels_of(facts, value):
    acc = defaultdict(list)
    for f in facts:
        if f["observation_id"] is not None and f["pressure"] is not None and f[value] is not None:
            acc[(f["observation_id"], f["pressure"])].append(f[value])
    per_cast = defaultdict(list)
    for (obs, p), vals in acc.items():
        per_cast[obs].append((p, sum(vals) / len(vals)))
    return {k: sorted(v) for k, v in per_cast.items()}


def interp(levels, target):
    ps = [p for p, _ in levels]
    if not ps or target < ps[0] or target > ps[-1]:
        return None
    for p, t in levels:
        if p == target:
            return t
    for (p1, t1), (p2, t2) in zip(levels, levels[1:]):
        if p1 < target < p2:
            return t1 + (t2 - t1) * (target - p1) / (p2 - p1)
    return None


def test_standard_levels_and_mixed_layer(spark, odd_dir, built):
    lv = levels_of(built["facts"], "temperature")
    exp, mld = [], []
    for obs, levels in lv.items():
        for s in STD:
            t = interp(levels, s)
            if t is not None:
                exp.append(dict(observation_id=obs, std_pressure=s, temperature=t))
        t10 = interp(levels, 10.0)
        if t10 is not None:
            deeper = [p for p, t in levels if p > 10.0 and abs(t - t10) > 0.2]
            mld.append(dict(observation_id=obs, t10=t10, mld_pressure=min(deeper) if deeper else None))
    compare(jobs.standard_level_temperatures(spark, odd_dir), exp, ["observation_id", "std_pressure"])
    compare(jobs.mixed_layer_depth(spark, odd_dir), mld, ["observation_id"])


def test_density_inversions(spark, odd_dir, built):
    exp = []
    for obs, levels in levels_of(built["facts"], "density").items():
        inv = sum(1 for (_, d1), (_, d2) in zip(levels, levels[1:]) if d1 - d2 > 0.03)
        if inv:
            exp.append(dict(observation_id=obs, levels=len(levels), inversions=inv))
    compare(jobs.density_inversions(spark, odd_dir), exp, ["observation_id"])


def test_binned_statistics(spark, odd_dir, built):
    rows = [f for f in built["facts"] if f["pressure"] is not None and f["temperature"] is not None]
    bins = defaultdict(list)
    for f in rows:
        bins[math.floor(f["pressure"] / 100) * 100.0].append(f["temperature"])
    exp = [dict(pressure_bin=b, records=len(v), median_temperature=float(np.median(v))) for b, v in bins.items()]
    compare(jobs.level_median_temperature(spark, odd_dir), exp, ["pressure_bin"])
    clipped = []
    for b, v in bins.items():
        kept = np.array(v)
        rounds = 0
        while True:
            mu, sd = kept.mean(), kept.std()
            keep = np.abs(kept - mu) <= 3 * sd
            if keep.all():
                break
            kept = kept[keep]
            rounds += 1
        clipped.append(dict(pressure_bin=b, kept=len(kept), removed=len(v) - len(kept), rounds=rounds,
                            mean_temperature=float(kept.mean())))
    compare(jobs.sigma_clipped_level_means(spark, odd_dir), clipped, ["pressure_bin"], tol=1e-6)
    q = {r.pressure_bin: r for r in jobs.approx_level_quantiles(spark, odd_dir).collect()}
    for b, v in bins.items():
        s = sorted(v)
        n = len(s)
        for frac, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            val = getattr(q[b], col)
            ranks = [i + 1 for i, x in enumerate(s) if x == val]
            assert ranks, (b, col)
            target = frac * n
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1, (b, col)


def test_histogram_and_missing(spark, odd_dir, built):
    ts = Counter((math.floor(f["temperature"]), math.floor(f["salinity"] * 10)) for f in built["facts"]
                 if f["temperature"] is not None and f["salinity"] is not None)
    compare(jobs.t_s_histogram(spark, odd_dir),
            [dict(t_bin=a, s_bin=b, records=n) for (a, b), n in ts.items()], ["t_bin", "s_bin"])
    exp = []
    for cruise, rows in groups(built["facts"], lambda f: f["cruise"]).items():
        e = dict(cruise=cruise, records=len(rows))
        for c in ["pressure", "temperature", "salinity", "potential_temp", "density"]:
            e[f"null_{c}"] = sum(1 for r in rows if r[c] is None)
        exp.append(e)
    compare(jobs.missing_readings_by_cruise(spark, odd_dir), exp, ["cruise"])


def test_cruise_queries(spark, odd_dir, built):
    dims = list(built["dims"].values())
    by_cruise = defaultdict(list)
    for d in dims:
        by_cruise[d["observation_id"].split("_")[0]].append(d)
    fact_cruise = Counter(f["cruise"] for f in built["facts"])
    exp = []
    for c, ds in by_cruise.items():
        times = [d["observed_at"] for d in ds if d["observed_at"] is not None]
        exp.append(dict(cruise=c, casts=len(ds), stations=len({d["station_id"] for d in ds}),
                        first_cast=min(times) if times else None, last_cast=max(times) if times else None,
                        records=fact_cruise.get(c, 0)))
    compare(jobs.cruise_summary(spark, odd_dir), exp, ["cruise"])
    gaps, tracks = [], []
    for c, ds in by_cruise.items():
        dated = sorted((d for d in ds if d["observed_at"] is not None),
                       key=lambda d: (d["observed_at"], d["observation_id"]))
        prev = None
        for d in dated:
            gaps.append(dict(observation_id=d["observation_id"], cruise=c,
                             prev_observation_id=prev["observation_id"] if prev else None,
                             gap_hours=(d["observed_at"] - prev["observed_at"]).total_seconds() / 3600 if prev else None))
            prev = d
        pos = [d for d in dated if d["latitude"] is not None and d["longitude"] is not None]
        if pos:
            km = 0.0
            for a, b in zip(pos, pos[1:]):
                p1, p2 = math.radians(a["latitude"]), math.radians(b["latitude"])
                dl = math.radians(b["longitude"] - a["longitude"])
                h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
                km += 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))
            tracks.append(dict(cruise=c, casts_used=len(pos), track_km=km))
    compare(jobs.cast_time_gaps(spark, odd_dir), gaps, ["observation_id"])
    compare(jobs.cruise_track_length(spark, odd_dir), tracks, ["cruise"], tol=1e-6)


def test_header_audits(spark, odd_dir, built):
    hs = built["headers"]
    per = defaultdict(list)
    for h in hs:
        per[h["observation_id"]].append(h)
    rep, conf = [], []
    for obs, lines in per.items():
        if len(lines) >= 2:
            times = [h["line_time"] for h in lines if h["line_time"] is not None]
            rep.append(dict(observation_id=obs, headers=len(lines), files=len({h["file_name"] for h in lines}),
                            first_time=min(times) if times else None, last_time=max(times) if times else None))
        fields = ["_station", "year", "month", "day", "hour", "minute", "lat_deg", "lat_min", "lat_dir",
                  "lon_deg", "lon_min", "lon_dir"]
        variants = {tuple(h[f] for f in fields) for h in lines}
        if len(variants) > 1:
            conf.append(dict(observation_id=obs, variants=len(variants)))
    compare(jobs.repeat_casts(spark, odd_dir), rep, ["observation_id"])
    compare(jobs.conflicting_repeat_headers(spark, odd_dir), conf, ["observation_id"])
    events = {(h["station"], h["observation_id"], h["line_time"]) for h in hs if h["line_time"] is not None}
    per_station = defaultdict(list)
    for st, obs, t in events:
        per_station[st].append((t, obs))
    visits = []
    for st, evs in per_station.items():
        evs.sort()
        cur = [evs[0]]
        for e in evs[1:]:
            if (e[0] - cur[-1][0]).total_seconds() > 12 * 3600:
                visits.append((st, cur))
                cur = [e]
            else:
                cur.append(e)
        visits.append((st, cur))
    exp = [dict(station_id=st, visit_start=v[0][0], visit_end=v[-1][0], events=len(v),
                cruises=len({o.split("_")[0] for _, o in v})) for st, v in visits]
    compare(jobs.station_visit_groups(spark, odd_dir), exp, ["station_id", "visit_start"])


def test_fact_audits(spark, odd_dir, built):
    facts = built["facts"]
    by_pid = groups(facts, lambda f: f["profile_id"])
    exp = [dict(profile_id=p, observation_id=r[0]["observation_id"], pressure=r[0]["pressure"], n_rows=len(r))
           for p, r in by_pid.items() if len(r) > 1]
    compare(jobs.duplicate_profile_ids(spark, odd_dir), exp, ["profile_id"])
    orphans = Counter(f["observation_id"] for f in facts if f["observation_id"] not in built["dims"])
    compare(jobs.orphan_profiles(spark, odd_dir),
            [dict(observation_id=o, records=n) for o, n in orphans.items()], ["observation_id"])
    dedup = []
    for p, rows in by_pid.items():
        best = min(rows, key=lambda r: (r["file_name"], r["line_no"]))
        dedup.append(dict(profile_id=p, file_name=best["file_name"], line_no=best["line_no"]))
    compare(jobs.deduplicate_profiles(spark, odd_dir), dedup, ["profile_id"])
    recs = []
    for f, n, line in sorted(set(built["rows"]), key=lambda r: (r[0], r[1])):
        if brute.kind(line) != "record":
            continue
        toks, r, many = brute.split_record(line)
        if not many and r["observation_id"] is not None and r["pressure"] is not None:
            recs.append((f, r["observation_id"], n, r["pressure"]))
    breaks = Counter()
    last = {}
    for f, obs, n, p in sorted(recs, key=lambda x: (x[0], x[1], x[2])):
        if (f, obs) in last and p <= last[(f, obs)]:
            breaks[(f, obs)] += 1
        last[(f, obs)] = p
    compare(jobs.non_monotonic_pressure(spark, odd_dir),
            [dict(file_name=f, observation_id=o, breaks=b) for (f, o), b in breaks.items()],
            ["file_name", "observation_id"])


def test_density_regression(spark, odd_dir, built):
    rows = [f for f in built["facts"] if all(f[c] is not None and f[c] > -900
                                             for c in ["density", "potential_temp", "salinity"])]
    x = np.array([[1.0, f["potential_temp"], f["potential_temp"] ** 2, f["salinity"]] for f in rows])
    y = np.array([f["density"] for f in rows])
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    rmse = float(np.sqrt(np.mean((y - x @ coef) ** 2)))
    got = jobs.density_regression(spark, odd_dir).collect()[0]
    assert got.rows_used == len(rows)
    for i in range(4):
        assert got[f"b{i}"] == pytest.approx(coef[i], rel=1e-6, abs=1e-8)
    assert got.rmse == pytest.approx(rmse, rel=1e-6)


def test_model_queries(spark, odd_dir, built):
    d = built["dims_df"]
    year = d["observed_at"].map(lambda t: None if t is None or pd.isna(t) else t.year)
    per = Counter(zip(d["station_id"], year))
    compare(jobs.casts_per_station_year(spark, odd_dir),
            [dict(station_id=s, year=y, casts=n) for (s, y), n in per.items()], ["station_id", "year"])
    month = Counter(None if pd.isna(t) else pd.Timestamp(t.year, t.month, 1).to_pydatetime() for t in d["observed_at"])
    compare(jobs.observations_by_time(spark, odd_dir),
            [dict(bucket=b, casts=n) for b, n in month.items()], ["bucket"])
    rollup = [dict(grouping_level="station", year=y, station_id=s, casts=n) for (s, y), n in per.items()]
    for y, n in Counter(year).items():
        rollup.append(dict(grouping_level="year", year=y, station_id=None, casts=n))
    rollup.append(dict(grouping_level="total", year=None, station_id=None, casts=len(d)))
    compare(jobs.count_rollup(spark, odd_dir), rollup, ["grouping_level", "year", "station_id"])
    sel = d[(d["observed_at"].notna()) & (d["latitude"].notna())]
    sel = sel[(sel["observed_at"] >= pd.Timestamp(2000, 1, 1)) & (sel["observed_at"] < pd.Timestamp(2010, 1, 1))
              & (sel["latitude"] >= 35.0)]
    compare(jobs.filter_members(spark, odd_dir),
            [dict(station_id=s, casts=n) for s, n in Counter(sel["station_id"]).items()], ["station_id"])
