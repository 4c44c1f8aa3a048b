"""Runnable jobs over a folder of lake tables.

Each function takes a session and a folder holding the lake's tables as
``<table>.parquet`` (``ciudades``, ``clima_horario``, ``respuestas_clima``,
``respuestas_geo``, ``ciudades_metadata``) and returns a DataFrame.  Jobs that
write tables write them under a fresh folder in the session's shared
checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climalake import schemas
from climalake.operators import cleaning, enrich, forecasts, geo, metadata, models, quality, sequences, stats, storms, summaries
from climalake.plans import extract as extract_plan
from climalake.plans import refresh as refresh_plan
from climalake.plans.process import ProcessRun, process_hourly, run_process
from climalake.session import scratch_path
from climalake.sources import fetch as fetch_stage
from climalake.sources import fields, lake, responses
from climalake.sources import requests as request_build
from climalake.sources.lake import read_table

TABLES = {
    "ciudades": schemas.CITIES,
    "clima_horario": schemas.RAW_WEATHER,
    "ciudades_metadata": schemas.METADATA,
    "respuestas_clima": schemas.FORECAST_RESPONSES,
    "respuestas_geo": schemas.GEOCODING_RESPONSES,
}


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One lake table with its declared schema."""
    return read_table(spark, f"{source_dir.rstrip('/')}/{name}.parquet", TABLES[name])


def latest_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.latest_hourly(table(spark, source_dir, "clima_horario"))


def _process(spark: SparkSession, source_dir: str) -> ProcessRun:
    root = scratch_path(spark, "processed")
    return run_process(
        spark,
        table(spark, source_dir, "clima_horario"),
        table(spark, source_dir, "ciudades_metadata"),
        f"{root}/clima_horario",
        f"{root}/resumen_diario",
    )


# --- processing run -------------------------------------------------------


def dedup_keep_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest extraction of every city and hour, renamed and filled."""
    return latest_rows(spark, source_dir)


def process_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the processed hourly and daily tables; returns the hourly table."""
    return _process(spark, source_dir).hourly


def daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the processed tables; returns the daily summary table."""
    return _process(spark, source_dir).summary


def daily_summary_unwritten(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily summary computed in one plan, without writing any table."""
    hourly = process_hourly(table(spark, source_dir, "clima_horario"), table(spark, source_dir, "ciudades_metadata"))
    return summaries.daily_summary(hourly)


def daily_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key daily measures for every city and day, in city and date order."""
    return summaries.daily_report(_process(spark, source_dir).summary)


def stage_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts observed while the processing run wrote its tables."""
    return _process(spark, source_dir).metrics_frame(spark)


def null_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.null_audit(table(spark, source_dir, "clima_horario"))


# --- analyses of the latest hourly rows -------------------------------------


def monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.monthly_summary(latest_rows(spark, source_dir))


def province_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.province_daily_summary(latest_rows(spark, source_dir), table(spark, source_dir, "ciudades_metadata"))


def hourly_climatology(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.hourly_climatology(latest_rows(spark, source_dir))


def weather_code_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.weather_code_histogram(latest_rows(spark, source_dir))


def windiest_cities_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.windiest_cities_per_day(latest_rows(spark, source_dir))


def city_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.city_records(latest_rows(spark, source_dir))


def latest_reading_per_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.latest_reading_per_city(latest_rows(spark, source_dir))


# --- data quality ------------------------------------------------------------


def raw_row_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.raw_row_checks(table(spark, source_dir, "clima_horario"))


def hourly_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.hourly_completeness(table(spark, source_dir, "clima_horario"))


def extraction_lag_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.extraction_lag_profile(table(spark, source_dir, "clima_horario"))


def orphan_weather_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orphan_weather_cities(latest_rows(spark, source_dir), table(spark, source_dir, "ciudades_metadata"))


def duplicate_metadata_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_metadata_cities(latest_rows(spark, source_dir), table(spark, source_dir, "ciudades_metadata"))


def city_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.city_name_variants(table(spark, source_dir, "clima_horario"))


# --- extraction ---------------------------------------------------------------


def response_validate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict and reason for every landed forecast response."""
    landed = responses.distinct_responses(table(spark, source_dir, "respuestas_clima"))
    return responses.response_report(responses.validate_forecast(landed))


def hourly_unnest(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per hour position of every valid forecast response."""
    landed = responses.distinct_responses(table(spark, source_dir, "respuestas_clima"))
    rows = responses.hourly_unnest(responses.validate_forecast(landed))
    return rows.select("respuesta_id", "posicion", "time", *responses.D.HOURLY_VARIABLES)


def geocode_first_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """First result of every usable geocoding response as a metadata row."""
    landed = responses.distinct_responses(table(spark, source_dir, "respuestas_geo"))
    return responses.geocode_first_match(responses.validate_geocoding(landed))


def _ingested_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    rows, _ = responses.ingest_forecast(table(spark, source_dir, "respuestas_clima"))
    return rows


def union_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """History plus rows from landed responses, the latter with columns reversed and no hour key."""
    history = table(spark, source_dir, "clima_horario")
    landed = _ingested_rows(spark, source_dir)
    reordered = landed.select(*[c for c in reversed(landed.columns) if c != "hora"])
    return cleaning.union_batches(history, reordered).select(*schemas.RAW_WEATHER_COLUMNS)


def forecast_ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest landed forecast responses into a new raw table; returns the table read back."""
    root = scratch_path(spark, "extract")
    extract_plan.ingest_forecast_responses(
        spark, table(spark, source_dir, "respuestas_clima"), f"{root}/raw/clima_horario",
        f"{root}/quarantine/clima", f"{root}/raw/_ingested",
    )
    return lake.read_raw_weather(spark, f"{root}/raw/clima_horario")


def metadata_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the metadata snapshot from landed geocoding responses; returns the table read back."""
    root = scratch_path(spark, "extract")
    extract_plan.refresh_metadata(
        spark, table(spark, source_dir, "respuestas_geo"), f"{root}/raw/ciudades_metadata", f"{root}/quarantine/ciudades"
    )
    return lake.read_metadata(spark, f"{root}/raw/ciudades_metadata")


def metadata_quarantine_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the metadata table from landed searches; returns its quarantine table with the reasons."""
    root = scratch_path(spark, "extract")
    quarantine = f"{root}/quarantine/ciudades"
    extract_plan.refresh_metadata(spark, table(spark, source_dir, "respuestas_geo"), f"{root}/raw/ciudades_metadata", quarantine)
    return lake.read_table(spark, quarantine, schemas.METADATA_QUARANTINE)


def failed_request_retries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests of both services to send again, since no answer to them was usable."""
    landed = responses.distinct_responses(table(spark, source_dir, "respuestas_clima"))
    searches = responses.distinct_responses(table(spark, source_dir, "respuestas_geo"))
    return request_build.failed_requests(responses.validate_forecast(landed), responses.validate_geocoding(searches))


def extract_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both extraction flows over landed responses, one report row per flow."""
    root = scratch_path(spark, "extract")
    reports = extract_plan.run_extract(
        spark,
        table(spark, source_dir, "respuestas_clima"),
        table(spark, source_dir, "respuestas_geo"),
        f"{root}/raw/clima_horario",
        f"{root}/raw/ciudades_metadata",
        f"{root}/quarantine",
        f"{root}/raw/_ingested",
    )
    return extract_plan.reports_frame(spark, reports)


def append_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lay the history out by date and hour, append rows from landed responses, read back."""
    path = f"{scratch_path(spark, 'raw')}/clima_horario"
    lake.append_partitioned(table(spark, source_dir, "clima_horario"), path)
    lake.append_partitioned(_ingested_rows(spark, source_dir), path)
    return lake.read_raw_weather(spark, path)


def raw_compaction_job(spark: SparkSession, source_dir: str, target_bytes: int = 128 * 2**20) -> DataFrame:
    """Lay the history out by date and hour, append landed rows, merge small files; returns rows and files per partition."""
    path = f"{scratch_path(spark, 'raw')}/clima_horario"
    lake.append_partitioned(table(spark, source_dir, "clima_horario"), path)
    lake.append_partitioned(_ingested_rows(spark, source_dir), path)
    before = lake.compact_partitions(spark, path, target_bytes=target_bytes)
    after = lake.partition_files(spark, path).withColumnRenamed("archivos", "archivos_despues")
    return after.join(before, ["fecha", "hora"]).select("fecha", "hora", "filas", "archivos_antes", "archivos_despues")


def raw_archive_job(spark: SparkSession, source_dir: str, corte: str = "2024-10-01") -> DataFrame:
    """Move superseded readings extracted before a date from the raw table to an archive; returns both tables' rows."""
    root = scratch_path(spark, "lake")
    paths = {"cruda": f"{root}/raw/clima_horario", "archivo": f"{root}/archive/clima_horario"}
    lake.append_partitioned(table(spark, source_dir, "clima_horario"), paths["cruda"])
    lake.move_marked_rows(spark, *paths.values(), lambda raw: cleaning.mark_superseded(raw, corte), "superseded")
    tables = [
        lake.read_raw_weather(spark, path).select(F.lit(name).alias("tabla"), "*")
        for name, path in paths.items() if lake.table_exists(spark, path)
    ]
    return cleaning.union_batches(*tables)


def city_name_repair_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the raw history with repaired city names as a raw table by date and hour; returns the table read back."""
    path = f"{scratch_path(spark, 'raw')}/clima_horario"
    repaired = cleaning.repair_city_names(table(spark, source_dir, "clima_horario"), table(spark, source_dir, "ciudades"))
    lake.overwrite_with_schema(repaired, path, partition_by=("fecha", "hora"))
    return lake.read_raw_weather(spark, path)


def overwrite_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace a metadata table holding the current snapshot with one from landed searches."""
    path = f"{scratch_path(spark, 'raw')}/ciudades_metadata"
    lake.overwrite_snapshot(table(spark, source_dir, "ciudades_metadata"), path)
    lake.overwrite_snapshot(responses.metadata_snapshot(table(spark, source_dir, "respuestas_geo")), path)
    return lake.read_metadata(spark, path)


def partition_pruned_scan(spark: SparkSession, source_dir: str, desde: str = "2024-07-01", hasta: str = "2024-07-07") -> DataFrame:
    """Raw rows of a date range; on a partitioned table only those folders are listed and read."""
    return lake.read_raw_range(spark, f"{source_dir.rstrip('/')}/clima_horario.parquet", desde, hasta)


def forecast_request_build(
    spark: SparkSession, source_dir: str, base_url: str = "https://api.meteo.example/v1/forecast",
    desde: str = "2025-01-15", hasta: str = "2025-01-15",
) -> DataFrame:
    """Forecast request of every configured city for a date range."""
    return request_build.forecast_requests(table(spark, source_dir, "ciudades"), desde, hasta, base_url)


def geocode_request_build(
    spark: SparkSession, source_dir: str, base_url: str = "https://geocoding.meteo.example/v1/search"
) -> DataFrame:
    """Geocoding search of every configured city."""
    return request_build.geocode_requests(table(spark, source_dir, "ciudades"), base_url)


def backfill_requests(
    spark: SparkSession, source_dir: str, desde: str = "2024-12-01", hasta: str = "2024-12-31",
    base_url: str = "https://api.meteo.example/v1/forecast",
) -> DataFrame:
    """Requests for configured city-days missing from the raw history."""
    return request_build.backfill_requests(
        table(spark, source_dir, "ciudades"), table(spark, source_dir, "clima_horario"), desde, hasta, base_url
    )


# --- sequences, statistics, geography, metadata, models ------------------------


def wind_alert_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return sequences.wind_alert_episodes(latest_rows(spark, source_dir))


def cold_band_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    return sequences.cold_band_streaks(latest_rows(spark, source_dir))


def wind_storm_events(spark: SparkSession, source_dir: str, radio_km: float = 100.0) -> DataFrame:
    """Storms: wind alerts at most an hour and a radius apart, joined into events."""
    return storms.wind_storms(latest_rows(spark, source_dir), radio_km)


def rolling_24h_precipitation(spark: SparkSession, source_dir: str) -> DataFrame:
    return sequences.rolling_24h_precipitation(latest_rows(spark, source_dir))


def interpolate_missing_temperature(spark: SparkSession, source_dir: str) -> DataFrame:
    return sequences.interpolate_missing_temperature(table(spark, source_dir, "clima_horario"))


def forecast_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return sequences.forecast_revisions(table(spark, source_dir, "clima_horario"))


def forecast_error_by_lead(spark: SparkSession, source_dir: str) -> DataFrame:
    return sequences.forecast_error_by_lead(table(spark, source_dir, "clima_horario"))


def daily_temperature_anomaly(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.daily_temperature_anomaly(latest_rows(spark, source_dir))


def temperature_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.temperature_trend(latest_rows(spark, source_dir))


def humidity_temperature_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.humidity_temperature_correlation(latest_rows(spark, source_dir))


def approx_temperature_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.approx_temperature_quantiles(latest_rows(spark, source_dir))


def approx_distinct_cities_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.approx_distinct_cities_per_day(table(spark, source_dir, "clima_horario"))


def heavy_hitter_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.heavy_hitter_cities(table(spark, source_dir, "clima_horario"))


def sample_raw_hourly(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return stats.sample_rows(table(spark, source_dir, "clima_horario"), fraction, seed)


def nearest_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    return geo.nearest_cities(table(spark, source_dir, "ciudades"))


def geocode_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    return geo.geocode_drift(table(spark, source_dir, "ciudades"), table(spark, source_dir, "ciudades_metadata"))


def metadata_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    new = responses.metadata_snapshot(table(spark, source_dir, "respuestas_geo"))
    return metadata.metadata_diff(table(spark, source_dir, "ciudades_metadata"), new)


def metadata_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the snapshot from landed searches into a metadata table by name; returns the table."""
    path = f"{scratch_path(spark, 'raw')}/ciudades_metadata"
    lake.overwrite_snapshot(table(spark, source_dir, "ciudades_metadata"), path)
    new = responses.metadata_snapshot(table(spark, source_dir, "respuestas_geo"))
    merged = metadata.metadata_upsert(lake.read_metadata(spark, path), new)
    lake.overwrite_with_schema(merged, path)
    return lake.read_metadata(spark, path)


def stale_cities(spark: SparkSession, source_dir: str, referencia: str = "2024-12-31", dias: int = 7) -> DataFrame:
    return metadata.stale_cities(table(spark, source_dir, "ciudades"), table(spark, source_dir, "clima_horario"), referencia, dias)


def city_climate_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.city_climate_clusters(latest_rows(spark, source_dir))


def rain_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.rain_classifier(latest_rows(spark, source_dir))


def next_hour_temperature_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.next_hour_temperature_model(latest_rows(spark, source_dir))


def forecast_correction_model(spark: SparkSession, source_dir: str, train_until: str = "2024-10-01") -> DataFrame:
    """Corrected temperature forecasts of later months, learnt from how earlier ones turned out."""
    return forecasts.forecast_correction(table(spark, source_dir, "clima_horario"), train_until)


def summary_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weather by city, province, country and overall, per day, month and year."""
    return summaries.summary_rollup(latest_rows(spark, source_dir), table(spark, source_dir, "ciudades_metadata"))


def daily_temperature_sketches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a temperature sketch per city and day; returns each month's quantiles, answered from the stored sketches."""
    path = f"{scratch_path(spark, 'processed')}/resumen_temperatura"
    lake.upsert_by_key(
        stats.daily_temperature_sketches(latest_rows(spark, source_dir)), path, ["city", "fecha"],
        schemas.TEMPERATURE_SKETCHES, partition_by="fecha",
    )
    sketches = lake.read_table(spark, path, schemas.TEMPERATURE_SKETCHES)
    month = F.substring("fecha", 1, 7).alias("mes")
    return stats.sketched_quantiles(sketches, month, {"p10": 0.1, "p50": 0.5, "p90": 0.9})


def temperature_change_points(
    spark: SparkSession, source_dir: str, penalizacion: float = 300.0, minimo: int = 10
) -> DataFrame:
    """Days on which a city's daily mean temperature moved to a new lasting level."""
    return stats.temperature_change_points(latest_rows(spark, source_dir), penalizacion, minimo)


def metadata_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each city's metadata, from the snapshot and then all landed searches; returns the history table."""
    root = scratch_path(spark, "raw")
    paths = f"{root}/_observaciones", f"{root}/ciudades_historia"
    metadata.refresh_metadata_history(spark, table(spark, source_dir, "ciudades_metadata"), *paths)
    landed = responses.distinct_responses(table(spark, source_dir, "respuestas_geo"))
    return metadata.refresh_metadata_history(spark, responses.geocode_first_match(responses.validate_geocoding(landed)), *paths)


def metadata_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest readings with the city metadata that held when each was extracted."""
    return enrich.metadata_as_of(latest_rows(spark, source_dir), metadata_history_job(spark, source_dir))


def response_schema_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fields of both services' responses that appear, vanish or change type from one day to the next."""
    forecasts_, searches = table(spark, source_dir, "respuestas_clima"), table(spark, source_dir, "respuestas_geo")
    return fields.field_changes(forecasts_, "clima").unionByName(fields.field_changes(searches, "ciudades"))


# --- refresh runs ----------------------------------------------------------------


def _raw_history(spark: SparkSession, source_dir: str, root: str) -> str:
    """Lay the raw history out as the lake's partitioned raw table."""
    path = f"{root}/raw/clima_horario"
    lake.append_partitioned(table(spark, source_dir, "clima_horario"), path)
    return path


def lake_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append newly landed forecasts to the raw history and rebuild the processed tables."""
    root = scratch_path(spark, "lake")
    raw_path = _raw_history(spark, source_dir, root)
    run = refresh_plan.refresh_lake(
        spark,
        table(spark, source_dir, "respuestas_clima"),
        raw_path,
        table(spark, source_dir, "ciudades_metadata"),
        f"{root}/processed/clima_horario",
        f"{root}/processed/resumen_diario",
        f"{root}/quarantine/clima",
        f"{root}/raw/_ingested",
    )
    return run.hourly


def hourly_upsert_changes(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Change set that newly landed forecasts make to the latest hourly rows, applied to a processed table.

    The processed hourly table is built from the history under ``root`` (a
    fresh scratch folder by default), laid out by day, and then upserted.
    """
    root = root or scratch_path(spark, "lake")
    history = table(spark, source_dir, "clima_horario")
    meta = table(spark, source_dir, "ciudades_metadata")
    hourly_path = f"{root}/processed/clima_horario"
    lake.upsert_by_key(process_hourly(history, meta), hourly_path, refresh_plan.KEYS, schemas.PROCESSED_HOURLY, "fecha")
    staged, staging = lake.stage(
        refresh_plan.hourly_upsert_changes(history, _ingested_rows(spark, source_dir)), "changes"
    )
    changed = refresh_plan.processed_rows(staged.drop("accion"), meta)
    # A city-hour's new row may fall on another day than its old one: the old day's rows go too.
    previous = lake.read_table(spark, hourly_path, schemas.PROCESSED_HOURLY).join(
        changed.select(*refresh_plan.KEYS), refresh_plan.KEYS, "left_semi"
    )
    lake.upsert_by_key(
        changed, hourly_path, refresh_plan.KEYS, schemas.PROCESSED_HOURLY, "fecha",
        replaced=previous.select(*refresh_plan.KEYS, "fecha"),
    )
    return staged


def incremental_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary rows of the city-days newly landed forecasts touch, replaced in the summary table."""
    root = scratch_path(spark, "lake")
    history = table(spark, source_dir, "clima_horario")
    meta = table(spark, source_dir, "ciudades_metadata")
    summary_path = f"{root}/processed/resumen_diario"
    keys = ["city", "fecha"]
    lake.upsert_by_key(daily_summary_unwritten(spark, source_dir), summary_path, keys, schemas.DAILY_SUMMARY, "fecha")
    staged, staging = lake.stage(
        refresh_plan.incremental_daily_summary(history, _ingested_rows(spark, source_dir), meta), "touched"
    )
    lake.upsert_by_key(staged, summary_path, keys, schemas.DAILY_SUMMARY, "fecha")
    return staged


# --- live service ------------------------------------------------------------------


def _land(spark: SparkSession, fetched: DataFrame, label: str, schema) -> DataFrame:
    """Land fetched responses once and read them back, so no later action repeats a request."""
    path = f"{scratch_path(spark, label)}/respuestas"
    run_id = path.rsplit("/", 2)[-2]
    landed = fetch_stage.with_response_ids(fetched, run_id)
    landed.select(*schema.fieldNames()).write.parquet(path)
    return lake.read_table(spark, path, schema)


def forecast_fetch(spark: SparkSession, source_dir: str, run_date: str | None = None) -> DataFrame:
    """Send today's forecast request of every configured city to the live service; returns the landed responses."""
    reqs = request_build.forecast_requests(table(spark, source_dir, "ciudades"), run_date, run_date)
    return _land(spark, fetch_stage.fetch(reqs), "forecast-fetch", schemas.FORECAST_RESPONSES)


def geocode_fetch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Send the geocoding search of every configured city to the live service; returns the landed responses."""
    reqs = request_build.geocode_requests(table(spark, source_dir, "ciudades"))
    return _land(spark, fetch_stage.fetch(reqs), "geocode-fetch", schemas.GEOCODING_RESPONSES)


def forecast_extract_job(spark: SparkSession, source_dir: str, run_date: str | None = None) -> DataFrame:
    """Fetch today's forecast of every configured city and append the valid rows to a raw table.

    Responses are landed first; rejected ones (including unreachable service)
    are quarantined.  Returns the verdict of every landed response.
    """
    landed = forecast_fetch(spark, source_dir, run_date)
    root = scratch_path(spark, "extract")
    extract_plan.ingest_forecast_responses(
        spark, landed, f"{root}/raw/clima_horario", f"{root}/quarantine/clima", f"{root}/raw/_ingested"
    )
    return responses.response_report(responses.validate_forecast(landed))


# --- single steps of the processing and extraction runs --------------------------


def table_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw hourly table, all rows and columns, read with its declared schema."""
    return table(spark, source_dir, "clima_horario")


def rename_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw hourly rows with the processed column names, all renamed at once."""
    return cleaning.rename_columns(table(spark, source_dir, "clima_horario"))


def fill_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Renamed raw rows with missing numbers as 0 and missing text as the fill label."""
    return cleaning.fill_nulls(cleaning.rename_columns(table(spark, source_dir, "clima_horario")))


def cast_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest rows with humidity and weather code truncated to whole numbers and time parsed, written back as text."""
    return cleaning.timestamp_to_text(cleaning.cast_types(latest_rows(spark, source_dir)))


def _derived(spark: SparkSession, source_dir: str, column: str) -> DataFrame:
    derived = enrich.derive_weather_columns(cleaning.cast_types(latest_rows(spark, source_dir)))
    return cleaning.timestamp_to_text(derived).select("city", "time_utc", "temperatura_c", "viento_kmh", column)


def temperature_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cold, mild or warm band of every latest hourly reading."""
    return _derived(spark, source_dir, "temperatura_categoria")


def wind_alert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wind alert flag of every latest hourly reading."""
    return _derived(spark, source_dir, "alerta_viento")


def wind_chill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apparent temperature of every latest hourly reading."""
    return _derived(spark, source_dir, "sensacion_termica_c")


def enrich_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed hourly rows joined to location metadata, without writing a table."""
    return process_hourly(table(spark, source_dir, "clima_horario"), table(spark, source_dir, "ciudades_metadata"))


def partition_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows from landed forecasts with request provenance and text date and hour keys."""
    return _ingested_rows(spark, source_dir)
