"""Derived columns and the location-metadata join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climalake import defaults as D
from climalake.functions.weather import temperature_band, wind_alert, wind_chill

METADATA_FIELDS = ["elevacion_m", "provincia", "zona_horaria", "poblacion"]


def derive_weather_columns(
    df: DataFrame,
    alert_kmh: float = D.WIND_ALERT_KMH,
    cold_below: float = D.COLD_BELOW_C,
    mild_below: float = D.MILD_BELOW_C,
) -> DataFrame:
    """Add ``temperatura_categoria``, ``alerta_viento`` and ``sensacion_termica_c``."""
    t, v = F.col("temperatura_c"), F.col("viento_kmh")
    return df.withColumns(
        {
            "temperatura_categoria": temperature_band(t, cold_below, mild_below),
            "alerta_viento": wind_alert(v, alert_kmh),
            "sensacion_termica_c": wind_chill(t, v),
        }
    )


def enrich_locations(facts: DataFrame, metadata: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Left join hourly rows to metadata on ``city = ciudad_nombre``, exact text.

    A city with k metadata rows gets k rows, one without any gets nulls.  Only
    the key and the added fields leave the dimension scan.  Spark broadcasts
    the dimension when its measured size is under the broadcast threshold and
    otherwise shuffles both sides; adaptive execution splits a hot city's
    partition on the fact side.
    """
    fields = METADATA_FIELDS if fields is None else fields
    dim = metadata.select(F.col("ciudad_nombre").alias("_join_city"), *fields)
    return facts.join(dim, facts["city"] == dim["_join_city"], "left").drop("_join_city")


def metadata_as_of(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Each reading with the city metadata that held when the reading was extracted.

    ``history`` has the versions of each name with the time they held, which never
    overlap, so no reading is multiplied.  A reading from before a city's first
    version gets nulls rather than a later version.
    """
    version = history.select(F.col("ciudad_nombre").alias("_city"), F.col("desde").alias("metadata_desde"), "hasta", "geo_id", *METADATA_FIELDS)
    clock = F.col("fecha_extraccion")
    held = (F.col("metadata_desde") <= clock) & (F.col("hasta").isNull() | (clock < F.col("hasta")))
    return readings.select("city", "time_utc", "temperatura_c", "fecha_extraccion").join(
        version, (F.col("city") == F.col("_city")) & held, "left"
    ).drop("_city", "hasta")
