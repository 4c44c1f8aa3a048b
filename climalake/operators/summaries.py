"""Aggregations over processed and latest hourly rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climalake import defaults as D
from climalake.operators.cleaning import LATEST_HOURLY_SQL, latest_hourly_sql
from climalake.sources.responses import FORECAST_ROWS_SQL
from climalake.functions.numeric import EXACT_SUM_TYPE, exact_mean, exact_sum, round_half_even_scaled

r2 = round_half_even_scaled


def daily_summary(processed: DataFrame) -> DataFrame:
    """Per city and local day: extremes, means, rainfall, alert hours and rows.

    Means are sums of values fixed to six decimals divided by the row count,
    then, like the apparent-temperature extremes and the rainfall total,
    rounded to two decimals with halves to even.  Filled zeros count as
    readings, and a city repeated by duplicate metadata counts each copy.
    The aggregate runs partially on the map side, so a hot city costs one
    partial row per task and day.
    """
    n = F.count(F.lit(1))
    t, s = F.col("temperatura_c"), F.col("sensacion_termica_c")
    return (
        processed.where(F.col("city").isNotNull() & F.col("fecha").isNotNull())
        .groupBy("city", "fecha")
        .agg(
            F.max(t).alias("temp_max_c"),
            F.min(t).alias("temp_min_c"),
            r2(exact_mean(t, n)).alias("temp_promedio_c"),
            r2(F.max(s)).alias("sensacion_max_c"),
            r2(F.min(s)).alias("sensacion_min_c"),
            r2(exact_mean(F.col("humidity_pct"), n)).alias("humedad_promedio"),
            F.max("viento_kmh").alias("viento_max_kmh"),
            r2(exact_mean(F.col("viento_kmh"), n)).alias("viento_promedio"),
            r2(F.coalesce(exact_sum(F.col("precipitacion_mm")), F.lit(0.0))).alias("precipitacion_total"),
            F.count_if(F.col("alerta_viento")).alias("horas_con_alerta"),
            n.alias("registros_horarios"),
        )
    )


def daily_report(summary: DataFrame) -> DataFrame:
    """The printed preview of the daily summary, ordered by city and day as plain text."""
    return summary.select(
        "city", "fecha", "temp_max_c", "temp_min_c", "temp_promedio_c", "precipitacion_total", "horas_con_alerta"
    ).orderBy("city", "fecha")


def monthly_summary(latest: DataFrame, alert_kmh: float = D.WIND_ALERT_KMH) -> DataFrame:
    """Per city and month: temperature extremes and mean, rainfall, wet days, alert hours.

    Wet days come from a first aggregate per city and day, so the second
    aggregate only sees one row per day.
    """
    daily = latest.groupBy("city", "fecha").agg(
        F.max("temperatura_c").alias("tmax"),
        F.min("temperatura_c").alias("tmin"),
        F.sum(F.col("temperatura_c").cast(EXACT_SUM_TYPE)).alias("tsum"),
        F.sum(F.col("precipitacion_mm").cast(EXACT_SUM_TYPE)).alias("psum"),
        F.count_if(F.col("viento_kmh") > alert_kmh).alias("alerts"),
        F.count(F.lit(1)).alias("rows"),
    )
    return (
        daily.groupBy("city", F.substring("fecha", 1, 7).alias("mes"))
        .agg(
            F.max("tmax").alias("temp_max_c"),
            F.min("tmin").alias("temp_min_c"),
            (F.sum("tsum").cast("double") / F.sum("rows")).alias("temp_promedio_c"),
            F.sum("psum").cast("double").alias("precipitacion_total"),
            F.count_if(F.col("psum") > 0).alias("dias_con_lluvia"),
            F.sum("alerts").alias("horas_con_alerta"),
            F.sum("rows").alias("horas"),
        )
    )


def province_daily_summary(latest: DataFrame, metadata: DataFrame, alert_kmh: float = D.WIND_ALERT_KMH) -> DataFrame:
    """Per province and day: cities reporting, mean and max temperature, rainfall, alert hours.

    Hours are first reduced to one row per city and day, and only then paired
    with metadata rows, so the join carries days rather than hours.  A city
    with two metadata rows in one province counts its hours twice.
    """
    per_city_day = latest.groupBy("city", "fecha").agg(
        F.count(F.lit(1)).alias("horas"),
        F.sum(F.col("temperatura_c").cast(EXACT_SUM_TYPE)).alias("tsum"),
        F.max("temperatura_c").alias("tmax"),
        F.sum(F.col("precipitacion_mm").cast(EXACT_SUM_TYPE)).alias("psum"),
        F.count_if(F.col("viento_kmh") > alert_kmh).alias("alerts"),
    )
    dim = metadata.where(F.col("provincia").isNotNull()).select(
        F.col("ciudad_nombre").alias("city"), "provincia"
    )
    paired = per_city_day.join(dim, "city")
    return paired.groupBy("provincia", "fecha").agg(
        F.count_distinct("city").alias("ciudades"),
        F.sum("horas").alias("horas"),
        (F.sum("tsum").cast("double") / F.sum("horas")).alias("temp_promedio_c"),
        F.max("tmax").alias("temp_max_c"),
        F.sum("psum").cast("double").alias("precipitacion_total"),
        F.sum("alerts").alias("horas_con_alerta"),
    )


def hourly_climatology(latest: DataFrame) -> DataFrame:
    """Typical day per city: mean temperature, humidity and wind at each hour of the day."""
    return latest.groupBy("city", "hora").agg(
        exact_mean(F.col("temperatura_c")).alias("temp_media_c"),
        exact_mean(F.col("humidity_pct")).alias("humedad_media"),
        exact_mean(F.col("viento_kmh")).alias("viento_medio_kmh"),
        F.count(F.lit(1)).alias("dias"),
    )


def weather_code_histogram(latest: DataFrame) -> DataFrame:
    """Hours per city and weather code, and their share of the city's hours.

    The city totals come from a window over the small per-code table, never
    over hourly rows.
    """
    counts = latest.groupBy("city", F.col("weather_code").cast("long").alias("weather_code")).agg(
        F.count(F.lit(1)).alias("horas")
    )
    total = F.sum("horas").over(Window.partitionBy("city"))
    return counts.withColumn("proporcion", F.col("horas") / total)


def windiest_cities_per_day(latest: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` windiest cities of each day by maximum hourly wind, ties by city name."""
    daily = latest.groupBy("fecha", "city").agg(F.max("viento_kmh").alias("viento_max_kmh"))
    w = Window.partitionBy("fecha").orderBy(F.col("viento_max_kmh").desc(), F.col("city"))
    return (
        daily.withColumn("rango", F.row_number().over(w))
        .where(F.col("rango") <= top)
        .select("fecha", "rango", "city", "viento_max_kmh")
    )


def city_records(latest: DataFrame) -> DataFrame:
    """Record high and low temperature and strongest wind per city, each with its first hour."""
    t, v, when = F.col("temperatura_c"), F.col("viento_kmh"), F.col("time_utc")
    return latest.groupBy("city").agg(
        F.max(t).alias("temp_max_c"),
        F.min_by(when, F.struct(-t, when)).alias("temp_max_en"),
        F.min(t).alias("temp_min_c"),
        F.min_by(when, F.struct(t, when)).alias("temp_min_en"),
        F.max(v).alias("viento_max_kmh"),
        F.min_by(when, F.struct(-v, when)).alias("viento_max_en"),
    )


def latest_reading_per_city(latest: DataFrame) -> DataFrame:
    """Each city's most recent hourly reading (time text order is time order)."""
    cols = ["temperatura_c", "humidity_pct", "viento_kmh", "precipitacion_mm", "fecha_extraccion"]
    row = F.max_by(F.struct(*cols), F.col("time_utc"))
    return latest.groupBy("city").agg(F.max("time_utc").alias("time_utc"), row.alias("r")).select(
        "city", "time_utc", *[F.col(f"r.{c}").alias(c) for c in cols]
    )


def _r2_sql(x: str) -> str:
    return f"(round_even(({x}) * 100, 0) / 100 + 0.0)"


def _exact_mean_sql(x: str) -> str:
    return f"(CAST(sum(CAST({x} AS DECIMAL(18,6))) AS DOUBLE) / count(*))"


def processed_hourly_sql(latest_sql: str) -> str:
    """Reference SQL (DuckDB) of the processed hourly rows over a latest-rows query."""
    chill = (
        "13.12 + 0.6215 * temperatura_c - 11.37 * pow(viento_kmh, 0.16)"
        " + 0.3965 * temperatura_c * pow(viento_kmh, 0.16)"
    )
    return f"""
SELECT strftime(strptime(l.time_utc, '%Y-%m-%dT%H:%M'), '%Y-%m-%d %H:%M:%S') AS time_utc,
       l.temperatura_c, CAST(trunc(l.humidity_pct) AS BIGINT) AS humidity_pct, l.viento_kmh,
       l.precipitacion_mm, CAST(trunc(l.weather_code) AS BIGINT) AS weather_code,
       l.city, l.latitud, l.longitud, l.fecha_extraccion, l.fecha, l.hora,
       CASE WHEN l.temperatura_c < 10 THEN 'Frío' WHEN l.temperatura_c < 20 THEN 'Templado' ELSE 'Cálido' END
         AS temperatura_categoria,
       l.viento_kmh > 50 AS alerta_viento,
       CASE WHEN l.temperatura_c <= 10 AND l.viento_kmh > 4.8 THEN round_even({chill}, 1) + 0.0
            ELSE l.temperatura_c END AS sensacion_termica_c,
       m.elevacion_m, m.provincia, m.zona_horaria, m.poblacion
FROM ({latest_sql}) l LEFT JOIN ciudades_metadata m ON l.city = m.ciudad_nombre
"""


def daily_summary_sql(processed_sql: str) -> str:
    """Reference SQL (DuckDB) of the daily summary over a processed-rows query."""
    return f"""
SELECT city, fecha,
       max(temperatura_c) AS temp_max_c,
       min(temperatura_c) AS temp_min_c,
       {_r2_sql(_exact_mean_sql("temperatura_c"))} AS temp_promedio_c,
       {_r2_sql("max(sensacion_termica_c)")} AS sensacion_max_c,
       {_r2_sql("min(sensacion_termica_c)")} AS sensacion_min_c,
       {_r2_sql(_exact_mean_sql("humidity_pct"))} AS humedad_promedio,
       max(viento_kmh) AS viento_max_kmh,
       {_r2_sql(_exact_mean_sql("viento_kmh"))} AS viento_promedio,
       {_r2_sql("coalesce(CAST(sum(CAST(precipitacion_mm AS DECIMAL(18,6))) AS DOUBLE), 0.0)")} AS precipitacion_total,
       CAST(count(*) FILTER (WHERE alerta_viento) AS BIGINT) AS horas_con_alerta,
       CAST(count(*) AS BIGINT) AS registros_horarios
FROM ({processed_sql})
GROUP BY city, fecha
"""

PROCESSED_HOURLY_SQL = processed_hourly_sql(LATEST_HOURLY_SQL)
DAILY_SUMMARY_SQL = daily_summary_sql(PROCESSED_HOURLY_SQL)

DAILY_REPORT_SQL = f"""
SELECT city, fecha, temp_max_c, temp_min_c, temp_promedio_c, precipitacion_total, horas_con_alerta
FROM ({DAILY_SUMMARY_SQL}) ORDER BY city, fecha
"""

# Reference SQL of the processed hourly rows over the history plus rows from landed forecasts.
REFRESHED_HOURLY_SQL = processed_hourly_sql(
    latest_hourly_sql(f"(SELECT * FROM clima_horario UNION ALL SELECT * FROM ({FORECAST_ROWS_SQL}))")
)


def summary_rollup(latest: DataFrame, metadata: DataFrame, alert_kmh: float = D.WIND_ALERT_KMH) -> DataFrame:
    """Weather by city, province, country and overall, per day, month and year, in one table.

    The hours are first reduced to a row per city and day, so all twelve kinds of
    group are built from that small table.  A city with k metadata rows counts k
    times, one without any under a missing country and province.
    """
    places = metadata.select(F.col("ciudad_nombre").alias("_city"), "pais", "provincia")
    per_day = latest.groupBy("city", "fecha").agg(
        F.count("*").alias("horas"), F.min("temperatura_c").alias("tmin"), F.max("temperatura_c").alias("tmax"),
        F.sum(F.col("temperatura_c").cast(EXACT_SUM_TYPE)).alias("tsum"),
        F.sum(F.col("precipitacion_mm").cast(EXACT_SUM_TYPE)).alias("psum"),
        F.count_if(F.col("viento_kmh") > alert_kmh).alias("alertas"),
    ).join(places, F.col("city") == F.col("_city"), "left")
    periods = F.array(*(
        F.struct(F.lit(unit).alias("unidad"), F.substring("fecha", 1, n).alias("periodo"))
        for unit, n in (("dia", 10), ("mes", 7), ("anio", 4))
    ))
    keys = ["unidad", "periodo", "pais", "provincia", "city"]
    level = F.grouping_id(*keys)
    return (
        per_day.select("*", F.inline(periods))
        .groupingSets([keys, keys[:4], keys[:3], keys[:2]], *keys)
        .agg(
            F.when(level == 0, "ciudad").when(level == 1, "provincia").when(level == 3, "pais").otherwise("total").alias("nivel"),
            F.count_distinct("city").alias("ciudades"), F.sum("horas").alias("horas"),
            F.min("tmin").alias("temp_min_c"), F.max("tmax").alias("temp_max_c"),
            (F.sum("tsum").cast("double") / F.sum("horas")).alias("temp_promedio_c"),
            F.sum("psum").cast("double").alias("precipitacion_total"), F.sum("alertas").alias("horas_con_alerta"),
        )
        .select(
            "nivel", *keys, "ciudades", "horas", "temp_min_c", "temp_max_c", "temp_promedio_c", "precipitacion_total",
            "horas_con_alerta",
        )
    )
