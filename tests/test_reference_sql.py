"""Reports against their DuckDB reference SQL on the regular and the odd tables."""

import pytest

from climalake import jobs
from climalake.operators import reference_sql as R
from climalake.sources import responses as RS

from conftest import duck, frames_equal

REPORTS = {
    "monthly_summary": (R.MONTHLY_SUMMARY_SQL, ["city", "mes"]),
    "province_daily_summary": (R.PROVINCE_DAILY_SUMMARY_SQL, ["provincia", "fecha"]),
    "hourly_climatology": (R.HOURLY_CLIMATOLOGY_SQL, ["city", "hora"]),
    "weather_code_histogram": (R.WEATHER_CODE_HISTOGRAM_SQL, ["city", "weather_code"]),
    "windiest_cities_per_day": (R.WINDIEST_CITIES_PER_DAY_SQL, ["fecha", "rango"]),
    "city_records": (R.CITY_RECORDS_SQL, ["city"]),
    "latest_reading_per_city": (R.LATEST_READING_PER_CITY_SQL, ["city"]),
    "null_audit": (R.NULL_AUDIT_SQL, ["nulos_antes"]),
    "hourly_completeness": (R.HOURLY_COMPLETENESS_SQL, ["city", "fecha"]),
    "extraction_lag_profile": (R.EXTRACTION_LAG_PROFILE_SQL, ["dias_retraso"]),
    "orphan_weather_cities": (R.ORPHAN_WEATHER_CITIES_SQL, ["city"]),
    "rolling_24h_precipitation": (R.ROLLING_24H_PRECIPITATION_SQL, ["city", "time_utc"]),
    "wind_alert_episodes": (R.WIND_ALERT_EPISODES_SQL, ["city", "inicio"]),
    "cold_band_streaks": (R.COLD_BAND_STREAKS_SQL, ["city"]),
    "stale_cities": (R.STALE_CITIES_SQL, ["ciudad_id"]),
    "backfill_requests": (R.BACKFILL_REQUESTS_SQL, ["ciudad_id", "fecha"]),
    "forecast_revisions": (R.FORECAST_REVISIONS_SQL, ["city", "time_utc"]),
    "geocode_first_match": (RS.GEOCODE_FIRST_MATCH_SQL, ["respuesta_id"]),
    "metadata_refresh_job": (RS.METADATA_SNAPSHOT_SQL, ["ciudad_nombre"]),
    "union_batches": (R.UNION_BATCHES_SQL, []),
    "partition_pruned_scan": (R.PARTITION_PRUNED_SCAN_SQL, []),
    "forecast_request_build": (R.FORECAST_REQUEST_BUILD_SQL, ["ciudad_id"]),
    "geocode_request_build": (R.GEOCODE_REQUEST_BUILD_SQL, ["ciudad_id"]),
    "interpolate_missing_temperature": (R.INTERPOLATE_MISSING_TEMPERATURE_SQL, ["ciudad", "time"]),
    "heavy_hitter_cities": (R.HEAVY_HITTER_CITIES_SQL, ["rango"]),
    "duplicate_metadata_cities": (R.DUPLICATE_METADATA_CITIES_SQL, ["ciudad_nombre"]),
    "forecast_error_by_lead": (R.FORECAST_ERROR_BY_LEAD_SQL, ["anticipacion_h"]),
    "metadata_upsert": (R.METADATA_UPSERT_SQL, []),
    "extract_job": (R.EXTRACT_JOB_SQL, ["flujo"]),
    "stage_metrics": (R.STAGE_METRICS_SQL, ["etapa", "metrica"]),
    "hourly_upsert_changes": (R.HOURLY_UPSERT_CHANGES_SQL, ["city", "time_utc"]),
    "incremental_daily_summary": (R.INCREMENTAL_DAILY_SUMMARY_SQL, ["city", "fecha"]),
}
TABLES = ("clima_horario", "ciudades_metadata", "ciudades", "respuestas_clima", "respuestas_geo")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_reference_sql(spark, data_dir, scale, name):
    sql, keys = REPORTS[name]
    d = f"{data_dir}/{scale}"
    got = getattr(jobs, name)(spark, d).toPandas()
    want = duck(d, *TABLES).execute(sql).df()
    for c in got.columns:
        if got[c].dtype != want[c].dtype and got[c].dtype.kind in "iu":
            want[c] = want[c].astype(got[c].dtype)
        if len(got) and isinstance(got[c].iloc[0], (list, tuple)) or c == "geo_ids":
            got[c], want[c] = got[c].map(tuple), want[c].map(tuple)
    frames_equal(got, want, keys or list(got.columns))
