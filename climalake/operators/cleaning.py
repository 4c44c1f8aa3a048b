"""Renaming, null filling, deduplication, casting and batch union."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climalake import defaults as D
from climalake.functions.numeric import nan_to_null
from climalake.functions.text import name_normal_form
from climalake.functions.times import parse_local_time
from climalake.session import gather, sort_tasks
from climalake.sources.lake import stage

# Order that decides which reading of a city-hour survives: the newest
# extraction as text, then the greater measurements and coordinates.
LATEST_ORDER = [
    "fecha_extraccion",
    "temperatura_c",
    "humidity_pct",
    "viento_kmh",
    "precipitacion_mm",
    "weather_code",
    "latitud",
    "longitud",
]
LATEST_KEYS = ["city", "time_utc"]


def rename_columns(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename columns all at once; absent sources are ignored, unmapped columns kept.

    One projection of aliases, so ``{a: b, b: c}`` swaps rather than chains.
    """
    mapping = D.RENAMES if mapping is None else mapping
    return df.select(*[F.col(c).alias(mapping.get(c, c)) for c in df.columns])


def fill_nulls(
    df: DataFrame,
    number_fill=D.NUMBER_FILL,
    text_fill: str = D.TEXT_FILL,
    columns: list[str] | None = None,
) -> DataFrame:
    """Null or NaN numbers become ``number_fill``; null text becomes ``text_fill``.

    Other types are left alone, and empty strings are not missing.  With
    ``columns`` only those are filled.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if columns is not None and f.name not in columns:
            pass
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.coalesce(nan_to_null(c), F.lit(number_fill).cast(f.dataType))
        elif isinstance(f.dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DecimalType)):
            c = F.coalesce(c, F.lit(number_fill).cast(f.dataType))
        elif isinstance(f.dataType, T.StringType):
            c = F.coalesce(c, F.lit(text_fill))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def by_city_day(df: DataFrame, city: str, time: str) -> tuple[DataFrame, list[Column]]:
    """Rows brought together by city and day of their time, and the columns that a window per city and hour needs.

    Readings of one day are alike, so they take little room while they travel, and
    they travel unsorted: sorting whole input splits first would spill them to disk.
    A city with a third of all rows still spreads over as many groups as it has
    days.  Windows and groupings whose keys include the returned ones need no
    further shuffle.
    """
    day = F.substring(time, 1, 10)
    return gather(df, city, day), [day, F.col(city), F.col(time)]


def keep_latest(df: DataFrame, city: str, time: str, order: list[Column]) -> DataFrame:
    """One row per city and time: the first under ``order``."""
    rows, keys = by_city_day(df, city, time)
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_rank", place).where(F.col("_rank") == 1).drop("_rank")


def dedup_keep_latest(df: DataFrame) -> DataFrame:
    """Keep the newest extraction of every city and hour.

    Expects renamed, filled rows.  The winner has the greatest
    ``fecha_extraccion`` as text; ties go to the greater temperature,
    humidity, wind, precipitation, weather code, latitude and longitude, in
    that order, and every remaining column breaks what is left, so exact
    copies collapse and the result never depends on row order.
    """
    rest = [c for c in df.columns if c not in LATEST_KEYS and c not in LATEST_ORDER]
    order = [F.col(c).desc() for c in LATEST_ORDER + rest]
    return keep_latest(df, *LATEST_KEYS, order).select(*df.columns)


def mark_superseded(raw: DataFrame, before: str, mark: str = "superseded") -> DataFrame:
    """Raw rows as stored, each marked whether it was extracted before a date and a newer reading of its city and hour outranks it.

    Marked rows never decide a latest reading.  Rows that tie for the first place are not marked.
    The rows of a day end up in one task, or in few when there are many, so they can be
    written by date and hour as they are.
    """
    # Only the keys are filled before the rows travel, so each row travels once and not twice side by side.
    named = [F.col(k).alias(n) for k, n in (("ciudad", "_city"), ("time", "_time"))]
    keys = [F.substring("_time", 1, 10), F.pmod(F.xxhash64("_city"), F.lit(1 + sort_tasks(raw) // 400))]
    rows = gather(fill_nulls(raw.select("*", *named), columns=["_city", "_time"]), *keys)
    filled = fill_nulls(rename_columns(rows.select("*", F.struct(*raw.columns).alias("_raw"))), columns=LATEST_ORDER)
    place = F.rank().over(Window.partitionBy(*keys, "_city", "_time").orderBy(*[F.col(c).desc() for c in LATEST_ORDER]))
    ranked = filled.withColumn("_place", place)
    return ranked.select("_raw.*", ((F.col("_place") > 1) & F.coalesce(F.col("_raw.fecha_extraccion") < before, F.lit(False))).alias(mark))


def superseded_readings(raw: DataFrame, before: str) -> DataFrame:
    """Raw rows extracted before a date that a newer reading of their city and hour outranks, as stored."""
    return mark_superseded(raw, before).where("superseded").drop("superseded")


def latest_hourly(raw: DataFrame) -> DataFrame:
    """Raw hourly rows renamed, filled and reduced to the latest per city and hour."""
    return dedup_keep_latest(fill_nulls(rename_columns(raw)))


def cast_types(df: DataFrame) -> DataFrame:
    """Parse ``time_utc`` strictly; humidity and weather code truncate to long.

    A malformed time fails the query, as does a value out of long range.
    """
    return df.withColumns(
        {
            "time_utc": parse_local_time(F.col("time_utc")),
            "weather_code": F.col("weather_code").cast("long"),
            "humidity_pct": F.col("humidity_pct").cast("long"),
        }
    )


def timestamp_to_text(df: DataFrame, column: str = "time_utc") -> DataFrame:
    """Write a timestamp column as ``YYYY-MM-DD HH:MM:SS`` text; text passes unchanged."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return df.withColumn(column, F.col(column).cast("timestamp_ntz").cast("string"))
    return df


def union_batches(*batches: DataFrame) -> DataFrame:
    """Multiset union of separately produced batches, columns matched by name.

    A column missing from a batch is null in its rows; nothing is deduplicated.
    """
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)


def repair_city_names(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Raw rows with misspelt and missing city names replaced by configured ones.

    A name that isn't configured becomes the one configured name that differs
    from it only in case, accents, Unicode form or spacing.  A missing name becomes
    the one that is configured for exactly the row's coordinates.  Where no name or
    several would do, the row stays as it is; no row is lost or multiplied, and
    repairing again changes nothing.
    """
    names = cities.where(F.col("nombre").isNotNull()).select("nombre", "latitud", "longitud").distinct()
    forms = names.select("nombre").distinct().withColumn("forma", name_normal_form(F.col("nombre")))
    forms = forms.groupBy("forma").agg(F.min("nombre").alias("_por_forma"), F.count("*").alias("n")).where("n = 1")
    spelt = raw.select("ciudad").where(F.col("ciudad").isNotNull()).distinct().join(names, F.col("ciudad") == F.col("nombre"), "left_anti")
    spelt = spelt.withColumn("forma", name_normal_form(F.col("ciudad"))).join(forms, "forma").select("ciudad", "_por_forma")
    places = names.groupBy(F.col("latitud").alias("_lat"), F.col("longitud").alias("_lon")).agg(
        F.min("nombre").alias("_por_lugar"), F.count_distinct("nombre").alias("n")
    ).where("n = 1").drop("n")
    # Stored, so that Spark knows their size and shuffles the readings only if these tables are large.
    spelt, places = stage(spelt, "city-spellings")[0], stage(places, "city-places")[0]
    here = F.col("ciudad").isNull() & (F.col("latitud") == F.col("_lat")) & (F.col("longitud") == F.col("_lon"))
    repaired = F.coalesce("_por_forma", "ciudad", "_por_lugar").alias("ciudad")
    return raw.join(spelt, "ciudad", "left").join(places, here, "left").select(*[repaired if c == "ciudad" else c for c in raw.columns])


def _filled(c: str, fill: str = "0.0") -> str:
    return f"coalesce(CASE WHEN isnan({c}) THEN NULL ELSE {c} END, {fill})"


def latest_hourly_sql(source: str = "clima_horario") -> str:
    """Reference SQL (DuckDB) of the latest hourly rows of a raw-table query or view."""
    return f"""
SELECT time_utc, temperatura_c, humidity_pct, viento_kmh, precipitacion_mm, weather_code,
       city, latitud, longitud, fecha_extraccion, fecha, hora
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY city, time_utc
      ORDER BY fecha_extraccion DESC, temperatura_c DESC, humidity_pct DESC, viento_kmh DESC,
               precipitacion_mm DESC, weather_code DESC, latitud DESC, longitud DESC,
               fecha DESC, hora DESC) AS rn
  FROM (
    SELECT coalesce("time", 'Sin dato') AS time_utc,
           {_filled("temperature_2m")} AS temperatura_c,
           {_filled("relative_humidity_2m")} AS humidity_pct,
           {_filled("wind_speed_10m")} AS viento_kmh,
           {_filled("precipitation")} AS precipitacion_mm,
           {_filled("weather_code")} AS weather_code,
           coalesce(ciudad, 'Sin dato') AS city,
           {_filled("latitud")} AS latitud,
           {_filled("longitud")} AS longitud,
           coalesce(fecha_extraccion, 'Sin dato') AS fecha_extraccion,
           coalesce(fecha, 'Sin dato') AS fecha,
           coalesce(hora, 'Sin dato') AS hora
    FROM {source}))
WHERE rn = 1
"""


# Reference SQL (DuckDB) of the latest hourly rows: renamed, filled, newest extraction per city-hour.
LATEST_HOURLY_SQL = latest_hourly_sql()
