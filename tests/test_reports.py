"""Reports over history against brute-force searches and worked examples; all rows are made up for the tests."""

import json
import random
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from climalake import schemas
from climalake.operators.cleaning import latest_hourly
from climalake.operators.enrich import metadata_as_of
from climalake.operators.metadata import metadata_observations, metadata_versions, refresh_metadata_history
from climalake.operators.summaries import summary_rollup
from climalake.sources.fields import body_fields, field_changes
from climalake.streaming.silence import run_silence_alerts


def raw_row(city, time, t=1.0, at="2024-07-01T00:00:00", wind=3.0, rain=0.5):
    return (time, t, 2.0, wind, rain, 5.0, city, 1.0, 2.0, at, time[:10], time[11:13])


def raw(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_WEATHER)


def place(name, geo_id, clock, people=1, country="AR", province="P"):
    return (name, geo_id, name, 1.0, 2.0, 3.0, country, "AR", province, "Z", people, clock)


def test_metadata_versions_and_readings_as_of(spark, scratch):
    seen = [
        place("a", 1, "2024-01"), place("a", 1, "2024-02"), place("a", 2, "2024-03"), place("a", 1, "2024-04"), place("a", None, "2024-04"),
        place("b", 5, "2024-02", people=None), place("b", 5, "2024-03", people=7),
    ]
    frame = spark.createDataFrame(seen, schemas.METADATA)
    versions = metadata_versions(metadata_observations(frame, frame))
    wanted = [("a", 1, "2024-01", "2024-03", 2), ("a", 2, "2024-03", "2024-04", 1), ("a", 1, "2024-04", None, 1),
              ("b", 5, "2024-02", "2024-03", 1), ("b", 5, "2024-03", None, 1)]
    assert sorted((r.ciudad_nombre, r.geo_id, r.desde, r.hasta, r.observaciones) for r in versions.collect()) == sorted(wanted, key=str)

    # Refreshes in any order, and repeated ones, give the table of a full rebuild.
    for part in (frame.where("fecha_extraccion >= '2024-03'"), frame.where("fecha_extraccion < '2024-03'"), frame):
        table = refresh_metadata_history(spark, part, f"{scratch}/seen", f"{scratch}/history")
    assert sorted(map(str, table.collect())) == sorted(map(str, versions.select(*table.columns).collect()))

    clocks = ["2023-12", "2024-01", "2024-02-15", "2024-03", "2024-05"]
    readings = latest_hourly(raw(spark, [raw_row(c, f"2024-01-01T{h:02d}:00", at=at) for c in "abz" for h, at in enumerate(clocks)]))
    got = {(r.city, r.fecha_extraccion): (r.metadata_desde, r.geo_id, r.poblacion) for r in metadata_as_of(readings, versions).collect()}
    for city in "abz":
        for clock in clocks:
            held = max((v for v in wanted if v[0] == city and v[2] <= clock), key=lambda v: v[2], default=(None,) * 3)
            assert got.pop((city, clock))[:2] == (held[2], held[1])
    assert not got


def brute_runs(means, penalty, least):
    """All ways to cut the days, cheapest first; ties by number of runs, then starts."""
    n, best = len(means), None
    for k in range(n // least or 1):
        for cuts in combinations(range(1, n), k):
            parts = np.split(means, cuts)
            if k and min(map(len, parts)) < least:
                continue
            cost = round(sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * len(parts), 9)
            best = min(best or (cost, k, cuts), (cost, k, cuts))
    return [0, *best[2]]


def test_rollup_levels_equal_their_own_reports(spark):
    rng = random.Random(3)
    rows = [raw_row(c, f"{y}-0{m}-01T{h:02d}:00", rng.randint(0, 30) / 10, wind=rng.choice([10.0, 60.0])) for c in "abcd" for y in (2023, 2024) for m in (1, 2) for h in range(5)]
    places = [("a", "AR", "P"), ("b", "AR", "Q"), ("b", "CL", None), ("c", None, None)]
    meta = spark.createDataFrame([place(n, 1, "2024", country=c, province=p) for n, c, p in places], schemas.METADATA)
    got = {tuple(r)[:6]: tuple(r)[6:] for r in summary_rollup(latest_hourly(raw(spark, rows)), meta).collect()}
    pairs = [(c, p, r) for r in rows for n, c, p in (places + [("d", None, None)]) if n == r[6]]
    wanted = {}
    for country, province, r in pairs:
        for unit, n in (("dia", 10), ("mes", 7), ("anio", 4)):
            for level, key in (("ciudad", (country, province, r[6])), ("provincia", (country, province, None)), ("pais", (country, None, None)), ("total", (None,) * 3)):
                wanted.setdefault((level, unit, r[0][:n], *key), []).append(r)
    assert set(got) == set(wanted)
    for key, group in wanted.items():
        temps = [r[1] for r in group]
        exact = (len({r[6] for r in group}), len(group), min(temps), max(temps), sum(temps) / len(temps), 0.5 * len(group), sum(r[3] > 50 for r in group))
        assert got[key] == pytest.approx(exact)


def test_fields_that_appear_vanish_or_change_type(spark):
    assert body_fields('{"a": {"b": [1, null, "x"]}, "c": null, "d": true, "d": 1.5}') == [
        {"campo": c, "tipo": t} for c, t in [("a", "object"), ("a.b", "array"), ("a.b[]", "number"), ("a.b[]", "string"), ("d", "number")]
    ]
    assert [body_fields(x) for x in (None, "", "[1]", "{} x", '{"a": NaN}', "{}")] == [None] * 5 + [[]]
    days = {"2024-01-01": [{"a": 1, "b": 1}], "2024-01-02": ["broken"], "2024-01-03": [{"a": "x"}, {"a": 1}], "2024-01-05": [{}], "2024-01-06": [{"c": [1]}]}
    rows = [(1, "x", "u", 200, b if b == "broken" else json.dumps(b), f"{d}T00:00") for d, bodies in days.items() for b in bodies]
    rows.append((2, "x", "u", 500, '{"z": 1}', "2024-01-03T00:00"))
    got = field_changes(spark.createDataFrame(rows, schemas.GEOCODING_RESPONSES), "f").collect()
    assert sorted(tuple(r)[1:] for r in got) == [
        ("2024-01-03", "2024-01-01", "a", "tipo", ["number"], ["number", "string"]), ("2024-01-03", "2024-01-01", "b", "desaparece", ["number"], []),
        ("2024-01-05", "2024-01-03", "a", "desaparece", ["number", "string"], []),
        ("2024-01-06", "2024-01-05", "c", "aparece", [], ["array"]), ("2024-01-06", "2024-01-05", "c[]", "aparece", [], ["number"]),
    ]


def test_silences_do_not_depend_on_order_or_restarts(spark, scratch):
    cities = spark.createDataFrame([(1, "a", 0.0, 0.0), (2, "b", 0.0, 0.0), (3, "never", 0.0, 0.0)], schemas.CITIES)
    rng, base = random.Random(4), datetime(2024, 1, 1)

    def stamp(hours):
        return (base + timedelta(hours=hours)).isoformat()

    signals = {"a": [0, 10, 58, 107, 200, 210], "b": [5, 53, 300], "other": [400]}
    rows = [raw_row(c, "2024-01-01T00:00", at=stamp(h)) for c, hours in signals.items() for h in hours] * 2
    rng.shuffle(rows)
    wanted = {("a", stamp(58), stamp(107)), ("a", stamp(107), stamp(200)), ("a", stamp(210), None), ("b", stamp(53), stamp(300)), ("b", stamp(300), None)}
    for i in range(0, len(rows), 6):
        raw(spark, rows[i : i + 6]).coalesce(1).write.parquet(f"{scratch}/landing/{i:03d}")
        got = run_silence_alerts(spark, f"{scratch}/landing/*", cities, f"{scratch}/out")
    assert {tuple(r) for r in got.collect()} == wanted
    # Every alert was raised once more than it was withdrawn, and no other is left standing.
    events = spark.read.parquet(f"{scratch}/out/eventos").groupBy("city", "ultima_senal").agg(
        (F.count_if(F.col("evento") == "alta") - F.count_if(F.col("evento") == "baja")).alias("n")).where("n <> 0").collect()
    assert {(r.city, r.ultima_senal, r.n) for r in events} == {(c, at, 1) for c, at, _ in wanted}
