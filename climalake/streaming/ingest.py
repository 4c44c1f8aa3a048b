"""Streaming ingest of landed forecast responses.

Landed responses arrive as files in a landing folder.  Two streaming queries
read them: one appends valid rows to the raw hourly table, partitioned by date
and hour, the other routes rejected responses to the quarantine table.  Each
uses Spark's file sink, whose commit log makes every micro-batch land exactly
once, and each checkpoints its progress, so a restart resumes where it
stopped.  The only state is the set of response ids already seen, which makes
a second landing of a response add nothing; city-hour deduplication is left
to processing.  Every micro-batch commits a file for each partition of that
state, so a new stream gets one partition per core rather than the session's
number of shuffle partitions.

A table fed by these streams is read through the sink's commit log, so it
must not also receive batch appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from climalake import schemas
from climalake.sources.responses import forecast_rows, quarantine_rows, validate_forecast


def landed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed forecast responses as a stream over a folder of Parquet files."""
    reader = spark.readStream.schema(schemas.FORECAST_RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def validated_stream(landed: DataFrame) -> DataFrame:
    """Each response id once (the stream remembers ids it has seen), then validated."""
    return validate_forecast(landed.dropDuplicates(["respuesta_id"]))


def _start(spark: SparkSession, writer: DataStreamWriter, available_now: bool) -> StreamingQuery:
    """Start a stream whose state has one partition per core; a checkpoint from before keeps its own number."""
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(spark.sparkContext.defaultParallelism))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def start_raw_ingest(
    spark: SparkSession,
    landing_dir: str,
    raw_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append valid responses' hourly rows to the raw table as they land.

    Rows of one hour meet in one task before they are written, so a micro-batch
    adds one file to each hour it touches instead of one per task and hour.
    """
    rows = forecast_rows(validated_stream(landed_stream(spark, landing_dir, max_files_per_trigger))).repartition("fecha", "hora")
    writer = (
        rows.writeStream.format("parquet")
        .option("path", raw_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("fecha", "hora")
        .outputMode("append")
    )
    return _start(spark, writer, available_now)


def start_quarantine(
    spark: SparkSession,
    landing_dir: str,
    quarantine_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Route every rejected response, with its reason, to the quarantine table as it lands."""
    rejected = quarantine_rows(validated_stream(landed_stream(spark, landing_dir, max_files_per_trigger)))
    writer = (
        rejected.writeStream.format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _start(spark, writer, available_now)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_ingest(spark: SparkSession, landing_dir: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest everything landed; returns the raw table. Rejected responses go to the quarantine table beside it."""
    run_quarantine(spark, landing_dir, root, max_files_per_trigger)
    run_to_end(start_raw_ingest(spark, landing_dir, f"{root}/clima_horario", f"{root}/_checkpoints/raw", max_files_per_trigger))
    return spark.read.schema(schemas.RAW_WEATHER).parquet(f"{root}/clima_horario").select(*schemas.RAW_WEATHER_COLUMNS)


def run_quarantine(spark: SparkSession, landing_dir: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the quarantine stream over everything landed; returns the quarantine table."""
    run_to_end(start_quarantine(spark, landing_dir, f"{root}/cuarentena", f"{root}/_checkpoints/quarantine", max_files_per_trigger))
    return spark.read.schema(schemas.QUARANTINE).parquet(f"{root}/cuarentena")
