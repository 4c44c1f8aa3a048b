"""Upkeep of the raw history and forecasts corrected from it; cities and readings are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from climalake import jobs, schemas
from climalake.operators.cleaning import latest_hourly, mark_superseded, repair_city_names, superseded_readings
from climalake.operators.quality import hourly_completeness
from climalake.sources import lake
from climalake.sources.requests import failed_requests
from climalake.sources.responses import validate_forecast, validate_geocoding
from climalake.streaming.completeness import run_completeness

CITIES = "ciudad_id long, nombre string, latitud double, longitud double"


def raw_row(city, time, t=1.0, at="2024-07-01T00:00:00", lat=1.0, lon=2.0):
    return (time, t, 2.0, 3.0, 4.0, 5.0, city, lat, lon, at, time[:10], time[11:13])


def raw(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_WEATHER)


def test_city_names_are_repaired_only_when_one_fits(spark, scratch):
    cities = spark.createDataFrame([
        (1, "Río Seco", 1.0, 1.0), (2, "Lago", 2.0, 2.0), (3, "LAGO", 3.0, 3.0), (4, "Lago", 4.0, 4.0),
        (5, "Monte", 5.0, 5.0), (6, "Valle", 5.0, 5.0), (7, "Straße", 6.0, 6.0),
    ], CITIES)
    expected = {
        ("Río Seco", 9.0): "Río Seco", ("rio  seco ", 9.0): "Río Seco", ("Río Seco", 9.0): "Río Seco", ("STRASSE", 9.0): "Straße",
        ("lago", 2.0): "lago", ("LAGO", 9.0): "LAGO", ("Otro", 1.0): "Otro", ("", 1.0): "",
        (None, 1.0): "Río Seco", (None, 2.0): "Lago", (None, 5.0): None, (None, 9.0): None,
    }
    rows = [raw_row(name, "2024-07-01T07:00", lat=at, lon=at) for name, at in expected for _ in range(2)]
    got = repair_city_names(raw(spark, rows), cities)
    wanted = sorted(((n, at) for (_, at), n in expected.items() for _ in range(2)), key=str)
    assert sorted(((r.ciudad, r.latitud) for r in got.collect()), key=str) == wanted
    assert got.columns == schemas.RAW_WEATHER_COLUMNS

    path = f"{scratch}/raw"
    lake.append_partitioned(raw(spark, rows), path)
    for _ in range(2):
        lake.overwrite_with_schema(repair_city_names(lake.read_raw_weather(spark, path), cities), path, partition_by=("fecha", "hora"))
        assert sorted(((r.ciudad, r.latitud) for r in lake.read_raw_weather(spark, path).collect()), key=str) == wanted


def noisy_history(days, seed=3):
    """Each day is forecast at midnight with noise that grows by the hour, and read a day later."""
    rng, rows = random.Random(seed), []
    for day in days:
        level = rng.gauss(15, 4)
        for hour in range(24):
            truth = level + 5 * (1 - abs(hour - 14) / 7) + rng.gauss(0, 0.1)
            time = f"{day}T{hour:02d}:00"
            rows.append(raw_row("x", time, truth + rng.gauss(0, 0.1 * hour), f"{day}T00:00:00"))
            rows.append(raw_row("x", time, truth, f"{day}T23:59:59"))
    return rows


@pytest.mark.parametrize("table", ["sf0.01"])
def test_correction_on_the_sample_tables(spark, data_dir, table):
    got = jobs.forecast_correction_model(spark, f"{data_dir}/{table}").toPandas()
    error = ((got[["pronostico", "corregido"]].sub(got["real"], axis=0) ** 2).mean()) ** 0.5
    assert len(got) > 1000 and error["corregido"] < 0.5 * error["pronostico"]


def test_streamed_completeness_equals_the_batch_report(spark, scratch):
    landing, root, rng = f"{scratch}/landing", f"{scratch}/stream", random.Random(1)
    landed = []
    for batch in range(4):
        # Late days, hours that come again in later files, a missing name and exact copies.
        rows = [raw_row(rng.choice(["a", "b", None]), f"2024-07-{rng.randint(1, 4):02d}T{rng.randint(0, 23):02d}:00") for _ in range(60)]
        landed += rows + rows[:5]
        raw(spark, rows + rows[:5]).coalesce(2).write.parquet(f"{landing}/{batch}")
        # Each call goes on from the checkpoint of the one before.
        got = run_completeness(spark, f"{landing}/*", root, max_files_per_trigger=1)
        wanted = hourly_completeness(raw(spark, landed))
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, wanted.select(*got.columns).collect()))
    assert sorted(map(tuple, run_completeness(spark, f"{landing}/*", root).collect())) == sorted(map(tuple, got.collect()))


BODY = '{"hourly": {"time": ["2024-07-01T00:00"], "temperature_2m": [1], "relative_humidity_2m": [1], "wind_speed_10m": [1], "precipitation": [0], "weather_code": [0]}}'


def forecasts(spark, rows):
    return spark.createDataFrame([(i, n, 1.0, 2.0, url, status, body, at) for i, n, url, status, body, at in rows], schemas.FORECAST_RESPONSES)


def test_requests_without_any_good_answer_are_sent_again(spark):
    landed = forecasts(spark, [
        (1, "a", "u1", 500, "down", "2024-07-01"), (2, "a", "u1", 200, BODY, "2024-07-02"), (3, "a", "u2", 500, "down", "2024-07-01"),
        (4, "a", "u2", 429, "slow", "2024-07-03"), (5, "a", "u2", 200, "{", "2024-07-03"), (6, "b", "u2", 404, None, "2024-07-01"),
    ])
    searches = spark.createDataFrame([
        (1, "a", "g1", 200, '{"results": []}', "2024-07-01"), (2, "b", "g2", 503, "down", "2024-07-01"), (3, "c", "g3", 200, "{}</html>", "2024-07-01"),
        (4, "d", "g4", 200, "[]", "2024-07-01"),
    ], schemas.GEOCODING_RESPONSES)
    got = failed_requests(validate_forecast(landed), validate_geocoding(searches)).collect()
    assert sorted((r.flujo, r.nombre, r.url, r.latitud, r.intentos, r.ultimo_intento, r.ultimo_status) for r in got) == [
        ("ciudades", "b", "g2", None, 1, "2024-07-01", 503), ("ciudades", "c", "g3", None, 1, "2024-07-01", 200),
        ("clima", "a", "u2", 1.0, 3, "2024-07-03", 200), ("clima", "b", "u2", 1.0, 1, "2024-07-01", 404),
    ]


def everything(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_superseded_readings_move_to_the_archive_once(spark, scratch, monkeypatch):
    new, old, older = "2024-11-01T00:00:00", "2024-07-01T00:00:00", "2024-06-01T00:00:00"
    time = "2024-06-30T07:00"
    stay = [
        raw_row("a", time, at=new), raw_row("a", time, at=new), raw_row("b", time, at=old), raw_row("b", time, at=old),
        raw_row("c", time, 0.0, at=old), raw_row("c", time, None, at=old), raw_row("d", "2024-06-30T08:00", at="2024-10-15T00:00:00"),
        raw_row("d", "2024-06-30T08:00", at=new), raw_row("e", "2024-06-29T08:00", at=old),
    ]
    go = [raw_row("a", time, None, at=old), raw_row("a", time, None, at=old), raw_row("a", time, at=older), raw_row(None, time, at=older)]
    stay.append(raw_row("Sin dato", time, at=old))
    source, target = f"{scratch}/raw", f"{scratch}/archive"
    lake.append_partitioned(raw(spark, stay + go), source)
    latest = everything(latest_hourly(raw(spark, stay + go)))

    def archive():
        lake.move_rows(superseded_readings(lake.read_raw_weather(spark, source), "2024-10-01"), source, target)

    # The run stops after the archive took the rows in and before the raw table let them go.
    switch = lake._switch

    def stopping(spark, path, before, folders, batch=None, **more):
        if path == source and batch:
            raise KeyboardInterrupt
        switch(spark, path, before, folders, batch, **more)

    with monkeypatch.context() as patched:
        patched.setattr(lake, "_switch", stopping)
        with pytest.raises(KeyboardInterrupt):
            archive()
    assert everything(lake.read_raw_weather(spark, source)) == everything(raw(spark, stay + go))
    late = [raw_row("f", time, at=older)]
    lake.append_partitioned(raw(spark, late), source)
    for _ in range(2):
        archive()
        assert everything(lake.read_raw_weather(spark, source)) == everything(raw(spark, stay + late))
        assert everything(lake.read_raw_weather(spark, target)) == everything(raw(spark, go))
    assert everything(latest_hourly(lake.read_raw_weather(spark, source)).where("city <> 'f'")) == latest

    # A newer reading arrives: the next run adds to the archive.
    lake.append_partitioned(raw(spark, [raw_row("f", time, at=new)]), source)
    archive()
    assert everything(lake.read_raw_weather(spark, target)) == everything(raw(spark, go + late))


def test_marked_rows_move_in_one_write(spark, scratch, monkeypatch):
    new, old, time, other = "2024-11-01T00:00:00", "2024-07-01T00:00:00", "2024-06-30T07:00", "2024-06-29T08:00"
    stay = [raw_row("a", time, at=new), raw_row("a", time, at=new), raw_row("b", time, None, at=old), raw_row("a", other, at=old)]
    go = [raw_row("a", time, None, at=old), raw_row("a", time, None, at=old)]
    source, target = f"{scratch}/raw", f"{scratch}/archive"
    lake.append_partitioned(raw(spark, stay + go), source)
    switch, seen = lake._switch, []

    def archive():
        lake.move_marked_rows(spark, source, target, lambda rows: seen.append(rows) or mark_superseded(rows, "2024-10-01"), "superseded")

    # The run stops after the archive took the rows in and before the raw table let them go.
    def stopping(spark, path, before, folders, batch=None, **more):
        if path == source and batch:
            raise KeyboardInterrupt
        switch(spark, path, before, folders, batch, **more)

    with monkeypatch.context() as patched:
        patched.setattr(lake, "_switch", stopping)
        with pytest.raises(KeyboardInterrupt):
            archive()
    assert everything(lake.read_raw_weather(spark, source)) == everything(raw(spark, stay + go))
    for _ in range(2):
        archive()
        assert everything(lake.read_raw_weather(spark, source)) == everything(raw(spark, stay))
        assert everything(lake.read_raw_weather(spark, target)) == everything(raw(spark, go))
    assert len(seen) == 3
    # The day that lost nothing is still the folder first written, and no draft is left.
    assert "fecha=2024-06-29" in lake.listing(spark, source).folders
    assert not lake._found(spark, source, "_draft-*")
