"""Plain pandas/Python versions of the trip computations, written for clarity, used as independent expected values."""

from __future__ import annotations

import math

import pandas as pd

from geodesic_reference import vincenty_km


def distinct_points(path: str) -> pd.DataFrame:
    df = pd.read_parquet(path).drop_duplicates(["trip", "seq"])
    return df.sort_values(["trip", "seq"]).reset_index(drop=True)


def _t(v):
    return None if v is None or pd.isna(v) else pd.Timestamp(v).to_pydatetime()


def _f(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)


def hops(points: pd.DataFrame) -> list[dict]:
    out = []
    for trip, g in points.groupby("trip", sort=False):
        prev = None
        for r in g.itertuples(index=False):
            rec = {"trip": trip, "seq": int(r.seq), "segment": int(r.segment), "time": _t(r.time),
                   "latitude": r.latitude, "longitude": r.longitude, "elevation": _f(r.elevation)}
            if prev is None:
                rec.update(previous_latitude=None, previous_longitude=None, previous_elevation=None,
                           previous_time=None, previous_segment=None, hop_km=0.0, hop_3d_km=0.0)
            else:
                flat = vincenty_km(prev["latitude"], prev["longitude"], r.latitude, r.longitude)
                e0, e1 = prev["elevation"], rec["elevation"]
                rec.update(previous_latitude=prev["latitude"], previous_longitude=prev["longitude"],
                           previous_elevation=e0, previous_time=prev["time"], previous_segment=prev["segment"],
                           hop_km=flat,
                           hop_3d_km=None if e0 is None or e1 is None else math.hypot(flat, (e1 - e0) / 1000.0))
            out.append(rec)
            prev = rec
    return out


def trip_totals(hop_rows: list[dict]) -> dict[str, dict]:
    totals: dict[str, dict] = {}
    for h in hop_rows:
        t = totals.setdefault(h["trip"], {"distance": 0.0, "distance_3d": 0.0, "first": None, "last": None})
        t["distance"] += h["hop_km"]
        if h["hop_3d_km"] is not None:
            t["distance_3d"] += h["hop_3d_km"]
        if h["time"] is not None:
            if t["first"] is None:
                t["first"] = h["time"]
            t["last"] = h["time"]
    for t in totals.values():
        if t["first"] is None:
            t["elapsed_time"] = None
        else:
            micros = (t["last"] - t["first"]) // pd.Timedelta(microseconds=1)
            t["elapsed_time"] = int(round(micros / 60_000_000))  # Python rounds half to even
        m, d = t["elapsed_time"], t["distance"]
        if m is None:
            t["average_speed"] = None
        elif m == 0:
            t["average_speed"] = 0.0 if d > 0 else None
        else:
            t["average_speed"] = d / (m / 60.0)
    return totals


def nearest(lat: float, lon: float, places: list[tuple], radius_km: float):
    best = None
    for pid, plat, plon, addr in places:
        if abs(plat - lat) > radius_km / 100.0:
            continue
        d = vincenty_km(lat, lon, plat, plon)
        if d <= radius_km and (best is None or d < best[0] - 1e-9 or (abs(d - best[0]) <= 1e-9 and pid < best[1])):
            best = (d, pid, addr)
    return best


def address_fields(addr) -> dict:
    keys = ["country", "state", "suburb", "neighbourhood", "postcode"]
    if addr is None:
        return {k: None for k in keys + ["city"]}
    m = dict(addr)
    out = {k: m.get(k) for k in keys}
    out["city"] = m["city"] if "city" in m else m.get("town")
    return out


ADDRESS = ["country", "state", "city", "suburb", "neighbourhood", "postcode"]
SUMMARY_FIELDS = ["time", "latitude", "longitude", "elevation", *ADDRESS, "weekday", "hour"]


def features(tables_dir: str, radius_km: float = 6.0) -> list[dict]:
    """Point features over distinct points: endpoint addresses, calendar fields and trip totals."""
    pts = distinct_points(f"{tables_dir}/track_points.parquet")
    gaz = pd.read_parquet(f"{tables_dir}/gazetteer.parquet")
    places = [(int(r.place_id), r.latitude, r.longitude, r.address) for r in gaz.itertuples(index=False)]
    hop_rows = hops(pts)
    totals = trip_totals(hop_rows)
    ends = {}
    for trip, g in pts.groupby("trip"):
        for seq in {int(g.seq.min()), int(g.seq.max())}:
            r = g[g.seq == seq].iloc[0]
            best = nearest(r.latitude, r.longitude, places, radius_km)
            ends[(trip, seq)] = address_fields(best[2]) if best else dict.fromkeys(ADDRESS)
    out = []
    for h in hop_rows:
        t = totals[h["trip"]]
        out.append({**{k: h[k] for k in ["trip", "seq", "time", "latitude", "longitude", "elevation"]},
                    **ends.get((h["trip"], h["seq"]), dict.fromkeys(ADDRESS)),
                    "elapsed_time": t["elapsed_time"], "distance": t["distance"], "average_speed": t["average_speed"],
                    "weekday": None if h["time"] is None else h["time"].strftime("%A"),
                    "hour": None if h["time"] is None else h["time"].hour})
    return out


def summary(feature_rows: list[dict], literal_origin: bool = False) -> pd.DataFrame:
    by_trip: dict[str, list[dict]] = {}
    for f in feature_rows:
        by_trip.setdefault(f["trip"], []).append(f)
    rows = []
    for trip, fs in by_trip.items():
        fs.sort(key=lambda f: f["seq"])
        row = {"trip": trip, "step": 0, **{k: fs[0][k] for k in ["elapsed_time", "distance", "average_speed"]}}
        for x in SUMMARY_FIELDS:
            if literal_origin:
                row[f"origin_{x}"] = fs[0][x]
            else:
                row[f"origin_{x}"] = next((f[x] for f in fs if f[x] is not None), None)
            row[f"destination_{x}"] = fs[-1][x]
        rows.append(row)
    return pd.DataFrame(rows).astype(object)
