"""Storms against a brute-force search over all pairs of alerts, made up for the tests."""

import math
import random

import pytest

from climalake import schemas
from climalake.operators.storms import wind_storms


def distance(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(h)))


def brute_storms(alerts, radius):
    """alerts: (city, minute of the year's first days, latitude, longitude, wind)."""
    left, storms = set(range(len(alerts))), []
    while left:
        group, front = set(), [left.pop()]
        while front:
            i = front.pop()
            group.add(i)
            near = {j for j in left if abs(alerts[i][1] - alerts[j][1]) <= 60 and distance(alerts[i][2:4], alerts[j][2:4]) <= radius}
            left -= near
            front += near
        members = [alerts[i] for i in group]
        start = min(m[1] for m in members)
        storms.append((
            clock(start), min(m[0] for m in members if m[1] == start), clock(max(m[1] for m in members)),
            len({m[0] for m in members}), len(members), max(m[4] for m in members),
        ))
    return sorted(storms)


def clock(minute):
    return f"2024-01-{1 + minute // 1440:02d}T{minute // 60 % 24:02d}:{minute % 60:02d}"


def frame(spark, alerts):
    rows = [(clock(m), 1.0, 2.0, wind, 0.0, 0.0, c, lat, lon, "2024-02-01T00:00:00", clock(m)[:10], clock(m)[11:13]) for c, m, lat, lon, wind in alerts]
    return spark.createDataFrame(rows, schemas.LATEST_HOURLY)


@pytest.mark.parametrize("radius", [20.0, 100.0, 400.0])
def test_storms_equal_brute_force(spark, radius):
    rng = random.Random(radius)
    # Dense places, a pair across the date line, one pole, and two cities on one spot.
    sites = [(f"c{i}", -34 + rng.gauss(0, 1.5), -60 + rng.gauss(0, 1.5)) for i in range(40)]
    sites += [("west", 0.0, 179.9), ("east", 0.0, -179.9), ("pole", 89.9, 10.0), ("pole2", 89.9, -170.0), ("é", *sites[0][1:])]
    slots = {(s, h) for s in range(len(sites)) for h in range(72) if rng.random() < 0.06}
    alerts = [(sites[s][0], 60 * h + rng.choice([0, 0, 30, 59]), *sites[s][1:], rng.choice([50.5, 60.0, 80.0])) for s, h in sorted(slots)]
    calm = [(c, m + 5000, lat, lon, 50.0) for c, m, lat, lon, _ in alerts[:20]]
    got = wind_storms(frame(spark, alerts + calm), radius).select("inicio", "ciudad_inicio", "fin", "ciudades", "horas", "viento_max_kmh")
    assert sorted(map(tuple, got.collect())) == brute_storms(alerts, radius)


def test_a_long_storm_and_none(spark):
    alerts = [("x", 60 * h, 1.0, 1.0, 60.0) for h in range(500)]
    assert [(r.inicio, r.horas) for r in wind_storms(frame(spark, alerts)).collect()] == [(clock(0), 500)]
    assert wind_storms(frame(spark, [])).count() == 0
