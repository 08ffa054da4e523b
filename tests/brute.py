"""Plain-Python versions of the line rules, used by the tests as an independent check.

They read a small table into memory row by row, so they are only meant for
test-sized inputs.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import re

HEADER_RE = re.compile(
    r"^[A-Z]{2}\d{4}\s+A[0-2]\d\s+A[0-2]\d\s+\d{4}\s+[01]?\d\s+[0-3]?\d\s+[0-2]?\d\s+[0-6]?\d"
    r"\s+[01]?[0-8]?\d\s+[0-6]?\d\.\d+\s*[NS]?\s+[01]?[0-8]?\d\s+[0-6]?\d\.\d+\s*[EW]?"
)
NUMBER_RE = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
MISSING_RE = re.compile(r"(?i)[+-]?(?:nan|inf|infinity)")
MISSING = {"NA"}
HEADER_FIELDS = ["cruise", "station", "_station", "year", "month", "day", "hour", "minute",
                 "lat_deg", "lat_min", "lat_dir", "lon_deg", "lon_min", "lon_dir"]
NUMERIC = {"year", "month", "day", "hour", "minute", "lat_deg", "lat_min", "lon_deg", "lon_min"}
INTS = {"year", "month", "day", "hour", "minute"}


def strip_cr(line):
    return line[:-1] if line.endswith("\r") else line


def kind(line):
    text = strip_cr(line)
    if re.fullmatch(r"\s*", text):
        return "blank"
    if HEADER_RE.match(text):
        return "header"
    return "record"


def number(tok):
    if tok is None or not NUMBER_RE.fullmatch(tok):
        return None
    v = float(tok)
    return v if math.isfinite(v) else None


def bad_number(tok):
    if tok is None or MISSING_RE.fullmatch(tok) or tok in MISSING:
        return False
    return not NUMBER_RE.fullmatch(tok)


def split_header(line):
    toks = re.findall(r"\S+", strip_cr(line))
    out = {}
    for i, name in enumerate(HEADER_FIELDS):
        tok = toks[i] if i < len(toks) else None
        if name in NUMERIC:
            v = number(tok)
            if name in INTS and v is not None:
                v = int(v) if v == int(v) else None
            out[name] = v
        else:
            out[name] = tok
    bad = any(bad_number(toks[i] if i < len(toks) else None)
              for i, n in enumerate(HEADER_FIELDS) if n in NUMERIC)
    return toks, out, len(toks) > 14, bad


def float_text(v):
    if v is None:
        return "None"
    r = repr(v)
    if "e" in r or "E" in r:
        r = format(v, "f").rstrip("0")
        if r.endswith("."):
            r += "0"
        if "." not in r:
            r += ".0"
    return r


def split_record(line):
    toks = re.findall(r"\S+", strip_cr(line))

    def get(i):
        return toks[i] if i < len(toks) else None

    row = {"cruise": get(0), "station": get(1)}
    for i, name in enumerate(["pressure", "temperature", "salinity", "potential_temp", "density"]):
        row[name] = number(get(i + 2))
    obs = None if row["cruise"] is None or row["station"] is None else f"{row['cruise']}_{row['station']}"
    row["observation_id"] = obs
    row["profile_id"] = hashlib.md5(
        f"{obs if obs is not None else 'None'}_{float_text(row['pressure'])}".encode()).hexdigest()
    return toks, row, len(toks) > 7


def cast_time(y, m, d, h, mi):
    try:
        base = dt.datetime(y, m, d)
    except (ValueError, TypeError):
        return None
    return base + dt.timedelta(hours=h, minutes=mi)


def coordinate(deg, minutes, positive):
    if deg is None or minutes is None:
        return None
    v = deg + minutes / 60 * (1 if positive else -1)
    return v if math.isfinite(v) else None


def build(rows):
    """rows: iterable of (file_name, line_no, line). Returns dict of results."""
    rows = sorted(rows, key=lambda r: (r[0], r[1]))
    facts, quarantine, headers = [], [], []
    for f, n, line in rows:
        k = kind(line)
        if k == "header":
            toks, h, many, bad = split_header(line)
            if many or bad:
                quarantine.append((f, n, line, "too_many_fields" if many else "bad_number"))
            else:
                headers.append((f, n, line, h))
        elif k == "record":
            toks, r, many = split_record(line)
            if many:
                quarantine.append((f, n, line, "too_many_fields"))
            else:
                facts.append(dict(r, file_name=f, line_no=n))
    merged = {}
    for f, n, line, h in headers:
        obs = f"{h['cruise']}_{h['station']}"
        m = merged.setdefault(obs, {})
        for key in ["year", "month", "day", "hour", "minute", "lat_deg", "lat_min", "lat_dir",
                    "lon_deg", "lon_min", "lon_dir"]:
            if m.get(key) is None and h[key] is not None:
                m[key] = h[key]
    dims = {}
    bad_obs = set()
    for obs, m in merged.items():
        try:
            dt.date(m["year"], m["month"], m["day"])
        except (ValueError, TypeError):
            bad_obs.add(obs)
            continue
        dims[obs] = {
            "observation_id": obs,
            "station_id": obs.split("_")[1],
            "observed_at": cast_time(m["year"], m["month"], m["day"], m["hour"], m["minute"]),
            "latitude": coordinate(m.get("lat_deg"), m.get("lat_min"), m.get("lat_dir") == "N"),
            "longitude": coordinate(m.get("lon_deg"), m.get("lon_min"), m.get("lon_dir") == "E"),
        }
    clean = []
    for f, n, line, h in headers:
        obs = f"{h['cruise']}_{h['station']}"
        if obs in bad_obs:
            quarantine.append((f, n, line, "bad_date"))
        else:
            t = cast_time(h["year"], h["month"], h["day"], h["hour"], h["minute"])
            clean.append(dict(h, file_name=f, line_no=n, observation_id=obs, line_time=t))
    return {"facts": facts, "dims": dims, "quarantine": quarantine, "headers": clean}
