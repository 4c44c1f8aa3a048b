"""Alerts for configured cities that stop sending weather.

Every extraction of a city is a signal.  Signals that follow one another closely
form a spell, and a silence is what lies between two spells, or after the last
one.  Spells are all that has to be kept: a late signal can only join, extend or
add some.  So the state is a row per city and spell, however many rows arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from climalake import schemas
from climalake.sources import lake
from climalake.streaming.ingest import run_to_end
from climalake.streaming.merged import raw_stream

SILENT_HOURS = 48


def _later(start: Column, hours: int) -> Column:
    """A clock text as a time, some hours on."""
    return start.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(hours))


def merge_spells(spells: DataFrame, hours: int) -> DataFrame:
    """Spells (``city``, ``desde``, ``hasta``) joined where at most ``hours`` lie between them.

    The row without a city holds the span of all signals, configured or not; its
    end is the clock that open silences are measured by.
    """
    clock = spells.where("city is null").groupBy("city").agg(F.min("desde").alias("desde"), F.max("hasta").alias("hasta"))
    order = Window.partitionBy("city").orderBy("desde", "hasta")
    before = F.max("hasta").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("desde").cast("timestamp_ntz") > _later(before, hours), F.lit(True))
    joined = (
        spells.where("city is not null").withColumn("apart", apart.cast("int")).withColumn("spell", F.sum("apart").over(order))
        .groupBy("city", "spell").agg(F.min("desde").alias("desde"), F.max("hasta").alias("hasta")).drop("spell")
    )
    return joined.unionByName(clock)


def silences(spells: DataFrame, hours: int) -> DataFrame:
    """Silences between spells, and those still open by the clock."""
    clock = spells.where("city is null").agg(F.max("hasta")).first()[0]
    after = F.lead("desde").over(Window.partitionBy("city").orderBy("desde"))
    found = spells.where("city is not null").select("city", F.col("hasta").alias("ultima_senal"), after.alias("reanudacion"))
    silent = F.col("reanudacion").isNotNull() | (F.lit(clock).cast("timestamp_ntz") > _later(F.col("ultima_senal"), hours))
    return found.where(silent)


def signals(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Each signal of a configured city as a spell of its own, and the span of all rows."""
    seen = raw.select("ciudad", "fecha_extraccion").distinct()
    names = cities.select(F.col("nombre").alias("city")).distinct()
    clock = F.col("fecha_extraccion")
    own = seen.join(names, F.col("ciudad") == F.col("city")).select("city", clock.alias("desde"), clock.alias("hasta"))
    span = seen.agg(F.lit(None).cast("string").alias("city"), F.min(clock).alias("desde"), F.max(clock).alias("hasta"))
    return own.unionByName(span.where("hasta is not null"))


def start_silence_alerts(
    spark: SparkSession, landing_dir: str, cities: DataFrame, spells_path: str, alerts_path: str, events_path: str,
    checkpoint: str, hours: int = SILENT_HOURS, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Raise, update and withdraw alerts for silent cities as raw rows stream in.

    The events of a micro-batch (``alta``, ``baja``, and ``fin`` when a silent city
    returns) are written under its number, and the spells last.  A batch that is
    repeated after a stop starts from the same spells and writes the same events.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        old = lake.read_table(s, spells_path, schemas.SPELLS) if lake.table_exists(s, spells_path) else s.createDataFrame([], schemas.SPELLS)
        new, staging = lake.stage(merge_spells(old.unionByName(signals(batch, cities)), hours), "spells")
        try:
            key = ["city", "ultima_senal"]
            was = silences(old, hours).select(*key, F.col("reanudacion").alias("antes"), F.lit(True).alias("was"))
            now = silences(new, hours).withColumn("now", F.lit(True))
            event = (
                F.when(F.col("was").isNull(), "alta").when(F.col("now").isNull(), "baja")
                .when(F.col("antes").isNull() & F.col("reanudacion").isNotNull(), "fin")
            )
            events = was.join(now, key, "full").select(event.alias("evento"), *key, "reanudacion", F.lit(batch_id).cast("long").alias("lote"))
            (
                events.where("evento is not null").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("lote").parquet(events_path)
            )
            lake.overwrite_with_schema(silences(new, hours), alerts_path)
            lake.overwrite_with_schema(new, spells_path)
        finally:
            lake.remove_own_folder(s, staging)

    return (
        raw_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(update).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def run_silence_alerts(
    spark: SparkSession, landing_dir: str, cities: DataFrame, root: str, hours: int = SILENT_HOURS, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the alerts over everything landed; returns the current alerts."""
    run_to_end(start_silence_alerts(
        spark, landing_dir, cities, f"{root}/rachas", f"{root}/silencios", f"{root}/eventos", f"{root}/_checkpoints/silence",
        hours, max_files_per_trigger,
    ))
    return lake.read_table(spark, f"{root}/silencios", schemas.SILENCES)
