"""Distances on the WGS-84 ellipsoid as native Spark column expressions.

``geodesic_km`` is the ellipsoidal geodesic distance between two coordinate
pairs as a single column expression. Short hops (the vast majority of GPS
steps) take the straight-line chord between the Earth-centred positions on the
ellipsoid and convert it to an arc, which is exact to a few parts in 1e9 below
20 km. Longer hops use Vincenty's inverse formula (1975) with its iterations
carried through ``aggregate``, so the expression keeps a fixed size wherever the
optimizer inlines it. Five iterations reach sub-millimetre precision up to about
17,000 km; farther pairs get more. Where Vincenty does not converge at all (within
about half a degree of the antipode) the result falls back to a great-circle
distance on a sphere of the mean radius.

``ecef_km`` and ``chord_km`` give Earth-centred coordinates and straight-line
chord lengths, used to bucket places for spatial joins: a chord is never longer
than the geodesic it spans, so "chord <= r" is a safe pre-filter for
"geodesic <= r".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS-84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A_M = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B_M = WGS84_A_M * (1 - WGS84_F)
WGS84_E2 = WGS84_F * (2 - WGS84_F)
# IUGG mean Earth radius in km, used only by the non-convergent fallback.
MEAN_RADIUS_KM = 6371.0088

DEFAULT_ITERATIONS = 5
# Pairs whose straight-line distance is above this (about 15,700 km along the surface) converge more slowly.
FAR_CHORD_KM = 12_000.0
FAR_ITERATIONS = 200


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wrapped_longitude_delta(lon1: str | Column, lon2: str | Column) -> Column:
    """lon2 - lon1 in degrees, wrapped into [-180, 180] across the antimeridian."""
    d = _col(lon2) - _col(lon1)
    return F.when(d > 180.0, d - 360.0).when(d < -180.0, d + 360.0).otherwise(d)


def ecef_km(lat: str | Column, lon: str | Column) -> tuple[Column, Column, Column]:
    """Earth-centred, Earth-fixed x, y, z in km of a point on the ellipsoid surface."""
    phi = F.radians(_col(lat))
    lam = F.radians(_col(lon))
    sin_phi = F.sin(phi)
    n = F.lit(WGS84_A_M / 1000.0) / F.sqrt(1.0 - WGS84_E2 * sin_phi * sin_phi)
    x = n * F.cos(phi) * F.cos(lam)
    y = n * F.cos(phi) * F.sin(lam)
    z = n * (1.0 - WGS84_E2) * sin_phi
    return x, y, z


def chord_km(lat1, lon1, lat2, lon2) -> Column:
    """Straight-line distance in km through the ellipsoid between two surface points."""
    x1, y1, z1 = ecef_km(lat1, lon1)
    x2, y2, z2 = ecef_km(lat2, lon2)
    return F.sqrt((x1 - x2) ** 2 + (y1 - y2) ** 2 + (z1 - z2) ** 2)


_STATE = ["L", "sU1", "cU1", "sU2", "cU2", "lam", "prev", "sl", "sS", "cS", "sig", "sA", "c2A", "c2Sm", "C", "A", "B"]


def _state(**changes: str) -> str:
    """named_struct text of the iteration state, with some fields replaced."""
    return "named_struct(" + ", ".join(f"'{k}', {changes.get(k, 's.' + k)}" for k in _STATE) + ")"


def _sql_vincenty_km(lat1: str, lon1: str, lat2: str, lon2: str, iterations: int) -> str:
    """Vincenty's inverse formula as SQL text for one higher-order expression.

    The state (longitude on the auxiliary sphere, its previous value, the
    reduced-latitude terms and the auxiliary quantities) is carried through
    ``aggregate``. Each iteration is split into small steps that only read
    state fields, so the expression stays compact however it is inlined, and
    it is SQL text so that building it is one call.
    """
    f = repr(WGS84_F)
    dlon = f"({lon2} - {lon1})"
    wrapped = f"CASE WHEN {dlon} > 180 THEN {dlon} - 360 WHEN {dlon} < -180 THEN {dlon} + 360 ELSE {dlon} END"
    big_l = f"radians({wrapped})"
    u1 = f"atan((1 - {f}) * tan(radians({lat1})))"
    u2 = f"atan((1 - {f}) * tan(radians({lat2})))"
    init = "named_struct(" + ", ".join(
        f"'{k}', {v}"
        for k, v in {
            "L": big_l, "sU1": f"sin({u1})", "cU1": f"cos({u1})", "sU2": f"sin({u2})", "cU2": f"cos({u2})",
            "lam": big_l, "prev": f"{big_l} + 1.0",
            **{k: "CAST(0.0 AS DOUBLE)" for k in _STATE[7:]},
        }.items()
    ) + ")"
    ep2 = repr((WGS84_A_M**2 - WGS84_B_M**2) / WGS84_B_M**2)
    steps = {
        0: _state(
            sl="sin(s.lam)",
            sS="sqrt(pow(s.cU2 * sin(s.lam), 2) + pow(s.cU1 * s.sU2 - s.sU1 * s.cU2 * cos(s.lam), 2))",
            cS="s.sU1 * s.sU2 + s.cU1 * s.cU2 * cos(s.lam)",
        ),
        1: _state(sig="atan2(s.sS, s.cS)", sA="CASE WHEN s.sS = 0 THEN 0.0 ELSE s.cU1 * s.cU2 * s.sl / s.sS END"),
        2: _state(c2A="1.0 - s.sA * s.sA"),
        3: _state(
            c2Sm="CASE WHEN s.c2A = 0 THEN 0.0 ELSE s.cS - 2.0 * s.sU1 * s.sU2 / s.c2A END",
            C=f"{f} / 16.0 * s.c2A * (4.0 + {f} * (4.0 - 3.0 * s.c2A))",
        ),
        4: _state(
            lam=f"s.L + (1.0 - s.C) * {f} * s.sA * (s.sig + s.C * s.sS * (s.c2Sm + s.C * s.cS * "
            "(-1.0 + 2.0 * s.c2Sm * s.c2Sm)))",
            prev="s.lam",
        ),
        5: _state(
            A=f"1.0 + s.c2A * {ep2} / 16384.0 * (4096.0 + s.c2A * {ep2} * (-768.0 + s.c2A * {ep2} * "
            f"(320.0 - 175.0 * s.c2A * {ep2})))",
            B=f"s.c2A * {ep2} / 1024.0 * (256.0 + s.c2A * {ep2} * (-128.0 + s.c2A * {ep2} * "
            f"(74.0 - 47.0 * s.c2A * {ep2})))",
        ),
    }
    # Each iteration runs steps 0-4; the final pass recomputes the terms of the
    # last longitude (steps 0-3) and the series coefficients (step 5).
    repeats = f"CASE WHEN {_sql_chord_km(lat1, lon1, lat2, lon2)} > {FAR_CHORD_KM!r} THEN {FAR_ITERATIONS} ELSE {int(iterations)} END"
    codes = f"concat(flatten(array_repeat(array(0, 1, 2, 3, 4), {repeats})), array(0, 1, 2, 3, 5))"
    step = "(s, k) -> CASE k " + " ".join(f"WHEN {k} THEN {v}" for k, v in steps.items()) + " END"
    delta_sigma = (
        "s.B * s.sS * (s.c2Sm + s.B / 4.0 * (s.cS * (-1.0 + 2.0 * s.c2Sm * s.c2Sm) "
        "- s.B / 6.0 * s.c2Sm * (-3.0 + 4.0 * s.sS * s.sS) * (-3.0 + 4.0 * s.c2Sm * s.c2Sm)))"
    )
    great_circle = _sql_great_circle_km(lat1, lon1, lat2, lon2, wrapped)
    finish = (
        "s -> CASE WHEN s.sS = 0 THEN 0.0 "
        "WHEN abs(s.lam - s.prev) < 1e-9 AND abs(s.lam) <= pi() "
        f"THEN {WGS84_B_M / 1000.0!r} * s.A * (s.sig - {delta_sigma}) "
        f"ELSE {great_circle} END"
    )
    return f"aggregate({codes}, {init}, {step}, {finish})"


def _sql_great_circle_km(lat1: str, lon1: str, lat2: str, lon2: str, wrapped_dlon: str) -> str:
    h = (
        f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({wrapped_dlon}) / 2), 2)"
    )
    return f"(2.0 * {MEAN_RADIUS_KM!r} * asin(sqrt(least(1.0, {h}))))"


def _sql_chord_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a_km = repr(WGS84_A_M / 1000.0)
    e2 = repr(WGS84_E2)

    def xyz(lat: str, lon: str) -> tuple[str, str, str]:
        n = f"({a_km} / sqrt(1.0 - {e2} * pow(sin(radians({lat})), 2)))"
        return (
            f"{n} * cos(radians({lat})) * cos(radians({lon}))",
            f"{n} * cos(radians({lat})) * sin(radians({lon}))",
            f"{n} * (1.0 - {e2}) * sin(radians({lat}))",
        )

    p, q = xyz(lat1, lon1), xyz(lat2, lon2)
    return "sqrt(" + " + ".join(f"pow(({a}) - ({b}), 2)" for a, b in zip(p, q)) + ")"


# Below this chord length the chord-to-arc conversion on the mean sphere is
# within a few parts in 1e9 of the ellipsoidal geodesic (error grows with the
# cube of the distance), so Vincenty's iteration only runs for long hops.
SHORT_HOP_KM = 20.0


def geodesic_km_sql(lat1: str, lon1: str, lat2: str, lon2: str, iterations: int = DEFAULT_ITERATIONS) -> str:
    """SQL text of :func:`geodesic_km` over four SQL expressions (for example quoted column names)."""
    chord = _sql_chord_km(lat1, lon1, lat2, lon2)
    short = f"2.0 * {MEAN_RADIUS_KM!r} * asin(least(1.0, ({chord}) / {2.0 * MEAN_RADIUS_KM!r}))"
    return (
        f"CASE WHEN ({chord}) <= {SHORT_HOP_KM!r} THEN {short} "
        f"WHEN ({chord}) IS NOT NULL THEN {_sql_vincenty_km(lat1, lon1, lat2, lon2, iterations)} END"
    )


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def geodesic_km(lat1: str, lon1: str, lat2: str, lon2: str, iterations: int = DEFAULT_ITERATIONS) -> Column:
    """WGS-84 geodesic distance in km between two points given by column names; null if any is null.

    Hops up to 20 km (almost all GPS steps) use the ellipsoidal chord converted
    to an arc; longer ones use Vincenty's formula, evaluated lazily only for
    those rows. Longitude differences wrap at the antimeridian.
    """
    return F.expr(geodesic_km_sql(_quote(lat1), _quote(lon1), _quote(lat2), _quote(lon2), iterations))


def with_geodesic_km(
    df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str, out: str, iterations: int = DEFAULT_ITERATIONS
) -> DataFrame:
    """``df`` with column ``out`` = :func:`geodesic_km` of the named columns."""
    return df.withColumn(out, geodesic_km(lat1, lon1, lat2, lon2, iterations))
