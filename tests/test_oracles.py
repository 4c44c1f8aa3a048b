"""Spark results against independent DuckDB SQL over the same tables."""

import pytest

from climalake import jobs
from climalake.operators.cleaning import LATEST_HOURLY_SQL
from climalake.operators.summaries import DAILY_SUMMARY_SQL, PROCESSED_HOURLY_SQL
from climalake.sources.responses import FORECAST_VALIDITY_SQL, HOURLY_UNNEST_SQL

from conftest import duck, frames_equal

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_latest_hourly(spark, data_dir, scale):
    d = f"{data_dir}/{scale}"
    got = jobs.dedup_keep_latest(spark, d).toPandas()
    want = duck(d, "clima_horario").execute(LATEST_HOURLY_SQL).df()
    frames_equal(got, want, ["city", "time_utc"])


@pytest.mark.parametrize("scale", SCALES)
def test_daily_summary(spark, data_dir, scale):
    d = f"{data_dir}/{scale}"
    got = jobs.daily_summary_unwritten(spark, d).toPandas()
    want = duck(d, "clima_horario", "ciudades_metadata").execute(DAILY_SUMMARY_SQL).df()
    frames_equal(got, want, ["city", "fecha"])


@pytest.mark.parametrize("scale", SCALES)
def test_validity_and_unnest(spark, data_dir, scale):
    d = f"{data_dir}/{scale}"
    con = duck(d, "respuestas_clima")
    verdict = jobs.response_validate(spark, d).toPandas().set_index("respuesta_id")["valido"]
    want = con.execute(FORECAST_VALIDITY_SQL).df().set_index("respuesta_id")["valido"]
    assert verdict.sort_index().equals(want.sort_index())
    got = jobs.hourly_unnest(spark, d).toPandas()
    expected = con.execute(HOURLY_UNNEST_SQL).df()
    frames_equal(got, expected, ["respuesta_id", "posicion"])


def test_forecast_rows(spark, data_dir):
    from climalake.sources.responses import FORECAST_ROWS_SQL

    d = f"{data_dir}/odd"
    got = jobs.partition_keys(spark, d).toPandas()
    want = duck(d, "respuestas_clima").execute(FORECAST_ROWS_SQL).df()
    frames_equal(got, want, list(got.columns))
