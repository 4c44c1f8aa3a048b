"""Hourly completeness kept up to date while raw rows stream in.

Spark's streaming state remembers the hours seen of every city and day, 24 as a
rule, and how many rows they came in.  There is no watermark, so a row counts
however late it comes, and the state grows by one entry per city and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from climalake import defaults as D
from climalake import schemas
from climalake.sources import lake
from climalake.streaming.ingest import run_to_end
from climalake.streaming.merged import raw_stream


def hours_seen(raw: DataFrame, text_fill: str = D.TEXT_FILL) -> DataFrame:
    """Completeness of every city and day as one aggregation, which a stream can keep as state."""
    rows, hours = F.count(F.lit(1)), F.size(F.collect_set("time")).cast("long")
    return raw.groupBy(F.coalesce("ciudad", F.lit(text_fill)).alias("city"), "fecha").agg(rows.alias("filas_crudas"), hours.alias("horas_distintas")).select(
        "city", "fecha", "filas_crudas", "horas_distintas",
        (24 - F.col("horas_distintas")).alias("horas_faltantes"),
        (F.col("filas_crudas") - F.col("horas_distintas")).alias("filas_superadas"),
    )


def start_completeness(
    spark: SparkSession, landing_dir: str, table_path: str, checkpoint: str, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the completeness table equal to a batch report over all rows that have landed.

    Each micro-batch replaces the rows of the cities and days it touches with
    their new totals, so a batch that is repeated after a stop changes nothing.
    """

    def update(changed: DataFrame, batch_id: int) -> None:
        staged, folder = lake.stage(changed, "completeness")
        try:
            lake.upsert_by_key(staged, table_path, ["city", "fecha"], schemas.COMPLETENESS, partition_by="fecha")
        finally:
            lake.remove_own_folder(changed.sparkSession, folder)

    return (
        hours_seen(raw_stream(spark, landing_dir, max_files_per_trigger))
        .writeStream.outputMode("update").foreachBatch(update)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_completeness(spark: SparkSession, landing_dir: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over everything landed; returns the completeness table."""
    table_path = f"{root}/completitud"
    run_to_end(start_completeness(spark, landing_dir, table_path, f"{root}/_checkpoints/completeness", max_files_per_trigger))
    return lake.read_table(spark, table_path, schemas.COMPLETENESS)
