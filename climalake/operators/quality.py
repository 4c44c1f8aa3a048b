"""Data-quality reports over the raw hourly table and the metadata join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climalake import defaults as D
from climalake.functions.numeric import missing
from climalake.functions.text import name_normal_form
from climalake.functions.times import RAW_TIME_PATTERN


def _is_missing(f: T.StructField):
    c = F.col(f.name)
    if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
        return missing(c)
    return c.isNull()


def _total(cols):
    return reduce(lambda a, b: a + b, cols, F.lit(0).cast("long"))


def null_audit(raw: DataFrame) -> DataFrame:
    """Missing cells before and after null filling, in one pass over the table.

    A cell is missing when null, or NaN in a floating column.  Filling
    replaces every missing number and every null text; cells of other types
    stay missing, so ``nulos_antes = nulos_reemplazados + nulos_restantes``.
    """
    fillable = (T.DoubleType, T.FloatType, T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DecimalType, T.StringType)
    before = [F.count_if(_is_missing(f)) for f in raw.schema.fields]
    replaced = [F.count_if(_is_missing(f)) for f in raw.schema.fields if isinstance(f.dataType, fillable)]
    agg = raw.agg(_total(before).alias("nulos_antes"), _total(replaced).alias("nulos_reemplazados"))
    return agg.select(
        "nulos_antes",
        "nulos_reemplazados",
        (F.col("nulos_antes") - F.col("nulos_reemplazados")).alias("nulos_restantes"),
    )


def raw_row_checks(raw: DataFrame) -> DataFrame:
    """Rows failing each data-quality check, every check listed even at zero."""
    t = F.col("time")
    day_ok = F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd").isNotNull()
    hour, minute = F.substring(t, 12, 2).cast("int"), F.substring(t, 15, 2).cast("int")
    time_ok = F.coalesce(t.rlike(RAW_TIME_PATTERN) & day_ok & (hour <= 23) & (minute <= 59), F.lit(False))
    measures = [F.col(c) for c in D.HOURLY_VARIABLES]
    any_null = reduce(lambda a, b: a | b, [c.isNull() for c in measures])
    any_nan = reduce(lambda a, b: a | b, [F.coalesce(F.isnan(c), F.lit(False)) for c in measures])
    h = F.col("relative_humidity_2m")
    checks = {
        "time_malformado": ~time_ok,
        "particion_inconsistente": F.coalesce(
            ~F.col("fecha").eqNullSafe(F.substring(t, 1, 10)) | ~F.col("hora").eqNullSafe(F.substring(t, 12, 2)),
            F.lit(True),
        ),
        "ciudad_nula": F.col("ciudad").isNull(),
        "ciudad_con_espacios": F.coalesce(F.col("ciudad").rlike(r"(?U)^\s|\s$"), F.lit(False)),
        "medida_nula": any_null,
        "medida_nan": any_nan,
        "humedad_fuera_de_rango": F.coalesce((h < 0) | (h > 100), F.lit(False)),
    }
    counts = raw.agg(*[F.count_if(cond).alias(name) for name, cond in checks.items()])
    stack = ", ".join(f"'{name}', `{name}`" for name in checks)
    return counts.selectExpr(f"stack({len(checks)}, {stack}) as (control, filas)")


def hourly_completeness(raw: DataFrame, text_fill: str = D.TEXT_FILL) -> DataFrame:
    """Per city and day: raw rows, distinct hours, missing hours and rows reruns added."""
    city = F.coalesce(F.col("ciudad"), F.lit(text_fill)).alias("city")
    per_hour = raw.groupBy(city, "fecha", "time").agg(F.count(F.lit(1)).alias("n"))
    return per_hour.groupBy("city", "fecha").agg(
        F.sum("n").alias("filas_crudas"),
        F.count(F.lit(1)).alias("horas_distintas"),
        (F.lit(24) - F.count(F.lit(1))).alias("horas_faltantes"),
        (F.sum("n") - F.count(F.lit(1))).alias("filas_superadas"),
    )


def extraction_lag_profile(raw: DataFrame) -> DataFrame:
    """Rows and extractions by whole days between a reading's day and its extraction day."""
    lag = F.datediff(F.to_date(F.substring("fecha_extraccion", 1, 10)), F.to_date("fecha")).alias("dias_retraso")
    per_extraction = raw.groupBy(lag, "ciudad", "fecha_extraccion").agg(F.count(F.lit(1)).alias("n"))
    return per_extraction.groupBy("dias_retraso").agg(
        F.sum("n").alias("filas"), F.count(F.lit(1)).alias("extracciones")
    )


def orphan_weather_cities(latest: DataFrame, metadata: DataFrame) -> DataFrame:
    """Cities of the latest hourly rows that no metadata row names exactly."""
    per_city = latest.groupBy("city").agg(
        F.count(F.lit(1)).alias("horas"), F.min("fecha").alias("primera_fecha"), F.max("fecha").alias("ultima_fecha")
    )
    names = metadata.select(F.col("ciudad_nombre").alias("city"))
    return per_city.join(names, "city", "left_anti")


def duplicate_metadata_cities(latest: DataFrame, metadata: DataFrame) -> DataFrame:
    """Names with several metadata rows, which multiply their hours in the enrichment join."""
    dup = (
        metadata.groupBy("ciudad_nombre")
        .agg(F.count(F.lit(1)).alias("filas_metadata"), F.sort_array(F.collect_list("geo_id")).alias("geo_ids"))
        .where(F.col("filas_metadata") >= 2)
    )
    hours = latest.groupBy(F.col("city").alias("ciudad_nombre")).agg(F.count(F.lit(1)).alias("horas_afectadas"))
    return dup.join(hours, "ciudad_nombre", "left").select(
        "ciudad_nombre", "filas_metadata", "geo_ids", F.coalesce("horas_afectadas", F.lit(0)).alias("horas_afectadas")
    )


def city_name_variants(raw: DataFrame) -> DataFrame:
    """Normal forms shared by two or more raw spellings of a city name.

    Rows are counted per spelling first, so the normalising helper only sees
    distinct names.
    """
    spellings = raw.where(F.col("ciudad").isNotNull()).groupBy("ciudad").agg(F.count(F.lit(1)).alias("n"))
    normal = spellings.withColumn("nombre_normal", name_normal_form(F.col("ciudad")))
    return (
        normal.groupBy("nombre_normal")
        .agg(F.sort_array(F.collect_list("ciudad")).alias("variantes"), F.sum("n").alias("filas"))
        .where(F.size("variantes") >= 2)
    )
