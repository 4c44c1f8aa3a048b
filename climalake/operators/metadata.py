"""City metadata maintenance: what a refresh changes, merging by name, stale cities."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climalake import schemas
from climalake.sources import lake

COMPARED = [c for c in schemas.METADATA_COLUMNS if c not in ("ciudad_nombre", "fecha_extraccion")]


def _row_sets(df: DataFrame, side: str) -> DataFrame:
    return df.groupBy("ciudad_nombre").agg(
        F.sort_array(F.collect_set(F.struct(*COMPARED))).alias(f"set_{side}"),
        F.sort_array(F.collect_list("geo_id")).alias(f"ids_{side}"),
    )


def metadata_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Names whose metadata rows differ between two snapshots: added, dropped or changed.

    Rows are compared as sets over the geocoded fields (null equals null),
    ignoring the snapshot clock.
    """
    both = _row_sets(old, "antes").join(_row_sets(new, "despues"), "ciudad_nombre", "full_outer")
    cambio = (
        F.when(F.col("set_antes").isNull(), F.lit("alta"))
        .when(F.col("set_despues").isNull(), F.lit("baja"))
        .otherwise(F.lit("cambio"))
    )
    empty = F.array().cast("array<bigint>")
    return both.where(~F.col("set_antes").eqNullSafe(F.col("set_despues"))).select(
        "ciudad_nombre",
        cambio.alias("cambio"),
        F.coalesce("ids_antes", empty).alias("geo_ids_antes"),
        F.coalesce("ids_despues", empty).alias("geo_ids_despues"),
    )


def metadata_upsert(old: DataFrame, new: DataFrame) -> DataFrame:
    """Merge a snapshot by name: every name in ``new`` gets exactly its new rows, others keep theirs."""
    kept = old.join(new.select("ciudad_nombre").distinct(), "ciudad_nombre", "left_anti")
    return kept.select(*schemas.METADATA_COLUMNS).unionByName(new.select(*schemas.METADATA_COLUMNS))


def stale_cities(cities: DataFrame, raw: DataFrame, referencia: str, dias: int) -> DataFrame:
    """Configured cities whose last raw day is missing or more than ``dias`` days before ``referencia``."""
    last = raw.where(F.col("ciudad").isNotNull()).groupBy(F.col("ciudad").alias("nombre")).agg(
        F.max("fecha").alias("ultima_fecha")
    )
    ref = F.to_date(F.lit(referencia))
    joined = cities.join(last, "nombre", "left")
    stale = F.col("ultima_fecha").isNull() | (F.to_date("ultima_fecha") < F.date_sub(ref, dias))
    return joined.where(stale).select(
        "ciudad_id", "nombre", "ultima_fecha", F.datediff(ref, F.to_date("ultima_fecha")).cast("int").alias("dias_sin_datos")
    )


def metadata_observations(*sources: DataFrame) -> DataFrame:
    """What was seen of each city at each clock, one row per name and clock.

    Sources are metadata tables and first matches of geocoding responses.  Of
    several observations with the same clock the one with the greatest attributes
    counts, in column order with nulls least, so adding a source again changes
    nothing.
    """
    seen = reduce(DataFrame.unionByName, (s.select(*schemas.METADATA_COLUMNS) for s in sources))
    kept = seen.groupBy("ciudad_nombre", "fecha_extraccion").agg(F.max(F.struct(*COMPARED)).alias("atributos"))
    return kept.select("ciudad_nombre", "atributos.*", "fecha_extraccion")


def metadata_versions(observations: DataFrame) -> DataFrame:
    """Every version of a city's metadata with the time it held.

    A version is a run of observations with equal attributes.  It holds from its
    first clock (``desde``) until that of the next version (``hasta``, null for the
    last).  A name has few observations, one per refresh.
    """
    clock = Window.partitionBy("ciudad_nombre").orderBy("fecha_extraccion")
    seen = observations.select("ciudad_nombre", "fecha_extraccion", F.struct(*COMPARED).alias("atributos"))
    changed = ~F.col("atributos").eqNullSafe(F.lag("atributos").over(clock))
    runs = seen.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(clock))
    versions = runs.groupBy("ciudad_nombre", "version").agg(
        F.first("atributos").alias("atributos"), F.min("fecha_extraccion").alias("desde"), F.count("*").alias("observaciones")
    )
    after = F.lead("desde").over(Window.partitionBy("ciudad_nombre").orderBy("desde"))
    return versions.select("ciudad_nombre", "atributos.*", "desde", after.alias("hasta"), "observaciones")


def refresh_metadata_history(spark: SparkSession, seen: DataFrame, observations_path: str, history_path: str) -> DataFrame:
    """Add observations to the stored ones and rebuild the history table from them; returns the history.

    Observations stored before stay, so a refresh gives the same history as a
    rebuild from all sources, and a repeated one changes nothing.
    """
    known = metadata_observations(seen)
    if lake.table_exists(spark, observations_path):
        known = metadata_observations(lake.read_metadata(spark, observations_path), known)
    lake.overwrite_with_schema(known, observations_path)
    lake.overwrite_with_schema(metadata_versions(lake.read_metadata(spark, observations_path)), history_path)
    return lake.read_table(spark, history_path, schemas.METADATA_HISTORY)
