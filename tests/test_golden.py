"""Boundary rows through every step of the processing run, with expected values worked by hand."""

import pytest
from pyspark.sql import functions as F

from climalake import schemas
from climalake.operators.summaries import daily_summary
from climalake.operators.quality import null_audit

E = ["2024-07-01T06:00:00.000000", "2024-07-02T06:00:00.000000"]
COORDS = {"Viedma": (-40.8135, -62.9967), "Córdoba": (-31.4201, -64.1888), "Rosario": (-32.9442, -60.6505)}
# city, time, extraction, temp, humidity, wind, precipitation
GOLDEN = [
    ("Viedma", "2024-07-01T00:00", 0, 3.0, 80.0, 10.0, 0.0),
    ("Viedma", "2024-07-01T00:00", 1, 0.0, 81.0, 20.0, 0.2),
    ("Viedma", "2024-07-01T01:00", 0, 10.0, 70.0, 4.9, 0.0),
    ("Viedma", "2024-07-01T02:00", 0, 10.0, 70.0, 4.8, 0.0),
    ("Viedma", "2024-07-01T03:00", 0, -5.0, 61.9, 50.0, 1.1),
    ("Viedma", "2024-07-01T04:00", 0, 5.0, 60.0, 50.1, 0.0),
    ("Viedma", "2024-07-01T05:00", 0, None, None, 20.0, None),
    ("Córdoba", "2024-07-01T23:00", 0, 20.0, 40.0, 60.0, 0.0),
    ("Córdoba", "2024-07-02T00:00", 1, 19.9, 41.0, None, 0.0),
    ("Rosario", "2024-07-01T00:00", 0, 9.9, 90.0, 10.0, 2.5),
]
EXPECTED = {
    ("Viedma", "2024-07-01 00:00:00"): ("Frío", False, -5.2),
    ("Viedma", "2024-07-01 01:00:00"): ("Templado", False, 9.8),
    ("Viedma", "2024-07-01 02:00:00"): ("Templado", False, 10.0),
    ("Viedma", "2024-07-01 03:00:00"): ("Frío", False, -15.0),
    ("Viedma", "2024-07-01 04:00:00"): ("Frío", True, -1.3),
    ("Viedma", "2024-07-01 05:00:00"): ("Frío", False, -5.2),
    ("Córdoba", "2024-07-01 23:00:00"): ("Cálido", True, 20.0),
    ("Córdoba", "2024-07-02 00:00:00"): ("Templado", False, 19.9),
    ("Rosario", "2024-07-01 00:00:00"): ("Frío", False, 8.5),
}
SUMMARY = {
    ("Córdoba", "2024-07-01"): (20.0, 20.0, 20.0, 20.0, 20.0, 40.0, 60.0, 60.0, 0.0, 1, 1),
    ("Córdoba", "2024-07-02"): (19.9, 19.9, 19.9, 19.9, 19.9, 41.0, 0.0, 0.0, 0.0, 0, 1),
    ("Rosario", "2024-07-01"): (9.9, 9.9, 9.9, 8.5, 8.5, 90.0, 10.0, 10.0, 2.5, 0, 1),
    ("Viedma", "2024-07-01"): (10.0, -5.0, 3.33, 10.0, -15.0, 57.0, 50.1, 24.97, 1.3, 1, 6),
}


@pytest.fixture()
def raw(spark):
    rows = [
        (t, temp, hum, wind, prec, 3.0, city, *COORDS[city], E[e], t[:10], t[11:13])
        for city, t, e, temp, hum, wind, prec in GOLDEN
    ]
    return spark.createDataFrame(rows, schemas.RAW_WEATHER)


@pytest.fixture()
def metadata(spark):
    def row(name, gid):
        return (name, gid, name, 0.0, 0.0, 10.0, "Argentina", "AR", "P", "America/Argentina/Cordoba", 1000, E[0])

    return spark.createDataFrame([row("Viedma", 1), row("Córdoba", 2)], schemas.METADATA)


def test_summary_rounding_halves(spark):
    from climalake.functions.numeric import round_half_even_scaled

    df = spark.createDataFrame([(0.125,), (1.015,), (0.545,), (-0.001,)], "x double")
    got = [r[0] for r in df.select(round_half_even_scaled(F.col("x"))).collect()]
    assert got == [0.12, 1.01, 0.55, 0.0]
    assert str(got[3]) == "0.0"


def test_fill_and_rename_edge_cases(spark):
    from climalake.operators.cleaning import fill_nulls, rename_columns

    df = spark.createDataFrame([(None, "", float("nan"), None, 5)], "ciudad string, otra string, t double, n bigint, keep int")
    renamed = rename_columns(df, {"ciudad": "city", "absent": "x"})
    assert renamed.columns == ["city", "otra", "t", "n", "keep"]
    row = fill_nulls(renamed).first()
    assert (row.city, row.otra, row.t, row.n, row.keep) == ("Sin dato", "", 0.0, 0, 5)


def test_renames_are_simultaneous(spark):
    from climalake.operators.cleaning import rename_columns

    df = spark.createDataFrame([(1, 2)], "a int, b int")
    swapped = rename_columns(df, {"a": "b", "b": "a"})
    assert swapped.columns == ["b", "a"] and tuple(swapped.first()) == (1, 2)
