"""Building forecast and geocoding requests from the configured cities.

URLs are plain string expressions over the city table, so building them for
millions of cities is a narrow projection.
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import quote_plus
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climalake import defaults as D
from climalake.functions.text import coordinate_text, form_encode


def today_in_request_zone(zone: str = D.REQUEST_TIME_ZONE) -> str:
    """Today's date in the request time zone, as ``YYYY-MM-DD``."""
    return dt.datetime.now(ZoneInfo(zone)).date().isoformat()


def forecast_url(
    lat: Column,
    lon: Column,
    start: Column,
    end: Column,
    base_url: str = D.FORECAST_URL,
    variables: list[str] | None = None,
    zone: str = D.REQUEST_TIME_ZONE,
) -> Column:
    """Forecast request URL for one location and an inclusive date range."""
    hourly = quote_plus(",".join(variables or D.HOURLY_VARIABLES))
    return F.concat(
        F.lit(f"{base_url}?latitude="),
        coordinate_text(lat),
        F.lit("&longitude="),
        coordinate_text(lon),
        F.lit(f"&hourly={hourly}&start_date="),
        start,
        F.lit("&end_date="),
        end,
        F.lit(f"&timezone={quote_plus(zone)}&wind_speed_unit={D.WIND_SPEED_UNIT}"),
    )


def forecast_requests(
    cities: DataFrame,
    desde: str | None = None,
    hasta: str | None = None,
    base_url: str = D.FORECAST_URL,
) -> DataFrame:
    """One forecast request per configured city for ``desde``..``hasta`` (default today)."""
    desde = desde or today_in_request_zone()
    hasta = hasta or desde
    return cities.select(
        "ciudad_id",
        "nombre",
        "latitud",
        "longitud",
        forecast_url(F.col("latitud"), F.col("longitud"), F.lit(desde), F.lit(hasta), base_url).alias("url"),
    )


def geocode_url(name: Column, base_url: str = D.GEOCODING_URL) -> Column:
    """Geocoding search URL for a name taken exactly as stored."""
    tail = f"&count={D.GEOCODING_COUNT}&language={D.GEOCODING_LANGUAGE}&format={D.GEOCODING_FORMAT}"
    return F.concat(F.lit(f"{base_url}?name="), form_encode(name), F.lit(tail))


def geocode_requests(cities: DataFrame, base_url: str = D.GEOCODING_URL) -> DataFrame:
    """One geocoding search per configured city."""
    return cities.select("ciudad_id", "nombre", geocode_url(F.col("nombre"), base_url).alias("url"))


def backfill_requests(
    cities: DataFrame,
    raw: DataFrame,
    desde: str,
    hasta: str,
    base_url: str = D.FORECAST_URL,
) -> DataFrame:
    """Configured city-days in ``desde``..``hasta`` without any raw row, with the request that fills each.

    The calendar is generated per city row, the raw scan is pruned to the
    range on its ``fecha`` partition key, and missing days are an anti join on
    (name, day).
    """
    days = cities.select(
        "ciudad_id",
        "nombre",
        "latitud",
        "longitud",
        F.explode(F.sequence(F.to_date(F.lit(desde)), F.to_date(F.lit(hasta)))).alias("day"),
    ).withColumn("fecha", F.col("day").cast("string"))
    present = (
        raw.where((F.col("fecha") >= desde) & (F.col("fecha") <= hasta) & F.col("ciudad").isNotNull())
        .select(F.col("ciudad").alias("nombre"), "fecha")
        .distinct()
    )
    missing = days.join(present, ["nombre", "fecha"], "left_anti")
    return missing.select(
        "ciudad_id",
        "nombre",
        "fecha",
        forecast_url(F.col("latitud"), F.col("longitud"), F.col("fecha"), F.col("fecha"), base_url).alias("url"),
    )


def failed_requests(forecasts: DataFrame, searches: DataFrame) -> DataFrame:
    """Requests to both services that never got a usable answer, with their last attempt.

    Takes validated responses, each id once.  A forecast fails if it isn't valid;
    a search only if the service refused it or its answer isn't JSON, as a city
    that the geocoder doesn't know needs no second search.
    """

    def unanswered(responses: DataFrame, flow: str, failed: Column, *where: Column) -> DataFrame:
        attempt = F.struct("fetched_at", "respuesta_id", "status", *where)
        return (
            responses.groupBy("nombre", "url")
            .agg(F.bool_and(failed).alias("failed"), F.count("*").alias("intentos"), F.max(attempt).alias("last"))
            .where("failed")
            .select(
                F.lit(flow).alias("flujo"), "nombre", "url", "last.latitud", "last.longitud", "intentos",
                F.col("last.fetched_at").alias("ultimo_intento"), F.col("last.status").alias("ultimo_status"),
            )
        )

    nowhere = [F.lit(None).cast("double").alias(c) for c in ("latitud", "longitud")]
    return unanswered(forecasts, "clima", ~F.col("valido"), F.col("latitud"), F.col("longitud")).unionByName(
        unanswered(searches, "ciudades", F.coalesce(F.col("motivo").isin("http", "json"), F.lit(False)), *nowhere)
    )
