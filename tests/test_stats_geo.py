"""Statistics, sketches, sampling, requests, metadata maintenance and geography."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from climalake import jobs, schemas
from climalake.operators import geo, metadata
from climalake.sources import requests


def test_request_urls(spark):
    cities = spark.createDataFrame([(1, "Río Ñu", -34.6037, -58.0), (2, "a~b*c d", 0.5, 1.25)], schemas.CITIES)
    geo_urls = [r.url for r in requests.geocode_requests(cities, "https://g.example/v1/search").collect()]
    assert geo_urls == [
        "https://g.example/v1/search?name=R%C3%ADo+%C3%91u&count=1&language=es&format=json",
        "https://g.example/v1/search?name=a~b%2Ac+d&count=1&language=es&format=json",
    ]
    url = requests.forecast_requests(cities, "2025-01-15", "2025-01-15", "https://f.example/v1/forecast").first().url
    assert url == (
        "https://f.example/v1/forecast?latitude=-34.6037&longitude=-58.0&hourly=temperature_2m%2Crelative_humidity_2m"
        "%2Cwind_speed_10m%2Cprecipitation%2Cweather_code&start_date=2025-01-15&end_date=2025-01-15"
        "&timezone=America%2FArgentina%2FBuenos_Aires&wind_speed_unit=kmh"
    )


def test_coordinates_round_trip_as_shortest_text(spark, data_dir):
    cities = jobs.table(spark, f"{data_dir}/sf0.1", "ciudades")
    for r in cities.select("latitud", "longitud", F.col("latitud").cast("string").alias("a"),
                           F.col("longitud").cast("string").alias("b")).collect():
        assert r.a == repr(r.latitud) and r.b == repr(r.longitud)


@pytest.mark.parametrize("layout", ["spread", "dense"])
def test_nearest_cities_equal_brute_force(spark, layout):
    rnd = random.Random(11)
    pts = [(i, round(rnd.uniform(-55, -20), 4), round(rnd.uniform(-75, -50), 4)) for i in range(1, 120)]
    pts += [(200, pts[0][1], pts[0][2]), (201, pts[0][1], pts[0][2]), (202, 60.0, 100.0)]  # shared site, far point
    if layout == "dense":
        # Most cities packed into a few metres: distinct sites of one tiny cluster.
        pts += [(1000 + i, -34.6 + rnd.uniform(0, 5e-5), -58.4 + rnd.uniform(0, 5e-5)) for i in range(300)]
    cities = spark.createDataFrame([(i, f"c{i}", a, b) for i, a, b in pts], schemas.CITIES)
    got = {(r.ciudad_id, r.rango): (r.vecino_id, r.distancia_km) for r in geo.nearest_cities(cities).collect()}
    def hav(a, b, c, d):
        p1, p2 = math.radians(a), math.radians(c)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
        return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(h)))

    dist = {(i, j): hav(a, b, c, d) for i, a, b in pts for j, c, d in pts if i != j}
    want = {}
    for i, _, _ in pts:
        ranked = sorted(((d, j) for (a, j), d in dist.items() if a == i))[:3]
        for r, (d, j) in enumerate(ranked, 1):
            want[(i, r)] = (j, d)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and got[k][1] == pytest.approx(want[k][1])


def test_metadata_diff_and_upsert(spark):
    def row(name, gid, pop=None):
        return (name, gid, name, 1.0, 2.0, 3.0, "Argentina", "AR", "P", "Z", pop, "2024-01-01")

    old = spark.createDataFrame([row("A", 1), row("B", 2), row("B", 3), row("C", 4)], schemas.METADATA)
    new = spark.createDataFrame([row("A", 1), row("B", 2), row("D", 5), row("C", 4, 10)], schemas.METADATA)
    diff = {r.ciudad_nombre: (r.cambio, r.geo_ids_antes, r.geo_ids_despues) for r in metadata.metadata_diff(old, new).collect()}
    assert diff == {"B": ("cambio", [2, 3], [2]), "C": ("cambio", [4], [4]), "D": ("alta", [], [5])}
    merged = metadata.metadata_upsert(old, new)
    assert sorted((r.ciudad_nombre, r.geo_id) for r in merged.collect()) == [("A", 1), ("B", 2), ("C", 4), ("D", 5)]
    again = metadata.metadata_upsert(merged, new)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_stale_cities_and_backfill(spark):
    cities = spark.createDataFrame([(1, "A", 0.0, 0.0), (2, "B", 0.0, 0.0), (3, "A", 1.0, 1.0)], schemas.CITIES)
    raw = spark.createDataFrame(
        [("2024-12-20T00:00", 1.0, 1.0, 1.0, 0.0, 0.0, "A", 0.0, 0.0, "x", "2024-12-20", "00")], schemas.RAW_WEATHER
    )
    stale = {r.ciudad_id: (r.ultima_fecha, r.dias_sin_datos) for r in metadata.stale_cities(cities, raw, "2024-12-31", 7).collect()}
    assert stale == {1: ("2024-12-20", 11), 2: (None, None), 3: ("2024-12-20", 11)}
    back = requests.backfill_requests(cities, raw, "2024-12-19", "2024-12-21", "https://f.example/v1/forecast")
    assert sorted((r.ciudad_id, r.fecha) for r in back.collect()) == [
        (1, "2024-12-19"), (1, "2024-12-21"), (2, "2024-12-19"), (2, "2024-12-20"), (2, "2024-12-21"),
        (3, "2024-12-19"), (3, "2024-12-21"),
    ]
