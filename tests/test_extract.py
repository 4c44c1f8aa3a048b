"""Landed-response handling, extraction flows and table writes, including failures."""

import json

import pytest
from pyspark.sql import functions as F

from climalake import schemas
from climalake.sources import lake
from climalake.sources.responses import (
    hourly_unnest,
    metadata_snapshot,
    validate_forecast,
    validate_geocoding,
)

VARS = ["temperature_2m", "relative_humidity_2m", "wind_speed_10m", "precipitation", "weather_code"]


def body(times, **arrays):
    hourly = {"time": times}
    for v in VARS:
        hourly[v] = arrays.get(v, [1.5] * len(times))
    return json.dumps({"latitude": 1.0, "hourly": hourly})


T2 = ["2024-07-01T06:00", "2024-07-01T07:00"]
# Response bodies below are made up for the tests.
CASES = [
    (1, 200, body(T2, relative_humidity_2m=[80, None]), True),
    (2, 200, body(T2, temperature_2m=[1.0]), False),
    (3, 200, body(T2)[:40], False),
    (4, 200, json.dumps({"latitude": 1.0}), False),
    (5, 500, "<html>" + "x" * 300 + "</html>", False),
    (6, 200, body(T2, temperature_2m=[1.0, "warm"]), False),
    (7, 200, body(["2024-07-01T06:00", None]), False),
    (8, 404, "", False),
    (9, 200, body([]), True),
]


@pytest.fixture()
def landed(spark):
    rows = [(i, "Río Ñu", -34.6, -58.4, "u", s, b, "2024-07-01T08:00:00.000001") for i, s, b, _ in CASES]
    rows.append(rows[0])
    return spark.createDataFrame(rows, schemas.FORECAST_RESPONSES)


def test_validity_verdicts_and_messages(landed):
    v = {r.respuesta_id: r for r in validate_forecast(landed.dropDuplicates(["respuesta_id"])).collect()}
    assert {i: v[i].valido for i in v} == {i: ok for i, _, _, ok in CASES}
    assert v[5].mensaje == "Error en forecast/Río Ñu: HTTP 500 - " + ("<html>" + "x" * 300)[:200]
    assert v[8].mensaje == "Error en forecast/Río Ñu: HTTP 404 - "
    assert all(v[i].mensaje for i in v if not v[i].valido)


def test_unnest_keeps_positions_and_widens(landed):
    rows = hourly_unnest(validate_forecast(landed.dropDuplicates(["respuesta_id"]))).collect()
    assert [(r.respuesta_id, r.posicion, r.time, r.relative_humidity_2m) for r in rows] == [
        (1, 0, "2024-07-01T06:00", 80.0),
        (1, 1, "2024-07-01T07:00", None),
    ]


def test_append_refuses_other_schema_and_doubles_on_repeat(spark, scratch):
    path = f"{scratch}/raw"
    row = ("2024-07-01T07:00", 1.0, 1.0, 1.0, 0.0, 0.0, "X", 0.0, 0.0, "e", "2024-07-01", "07")
    batch = spark.createDataFrame([row], schemas.RAW_WEATHER)
    lake.append_partitioned(batch, path)
    lake.append_partitioned(batch, path)
    assert lake.read_raw_weather(spark, path).where(F.col("hora") == "07").count() == 2
    with pytest.raises(lake.SchemaMismatch):
        lake.append_partitioned(batch.withColumn("extra", F.lit(1)), path)
    with pytest.raises(lake.SchemaMismatch):
        lake.append_partitioned(batch.withColumn("latitud", F.lit("x")), path, expected=None)
    assert lake.read_raw_weather(spark, path).count() == 2


GEO_OK = json.dumps({"results": [{"id": 7, "name": "Viedma", "latitude": -40.8, "longitude": -63.0,
                                  "country": "Argentina", "country_code": "AR", "admin1": "Río Negro"},
                                 {"id": 8, "name": "Viedma", "country_code": "CL"}]})


def geo_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.GEOCODING_RESPONSES)


def test_overwrite_with_schema_replaces_columns(spark, scratch):
    path = f"{scratch}/t"
    spark.createDataFrame([(1, "a")], "x int, y string").write.parquet(path)
    lake.overwrite_with_schema(spark.createDataFrame([("c", 2.0)], "city string, v double"), path)
    assert lake.stored_schema(spark, path).fieldNames() == ["city", "v"]
    back = lake.read_table(spark, path, lake.stored_schema(spark, path))
    assert [tuple(r) for r in back.collect()] == [("c", 2.0)]
