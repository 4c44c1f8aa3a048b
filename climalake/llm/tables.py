"""Reading corpus tables and keeping intermediate ones."""

from collections.abc import Callable
from contextvars import ContextVar

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climalake.session import scratch_path
from climalake.sources.lake import remove_own_folder

# Folders stored since the innermost call of ``settled`` began.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)

BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Limits what a Python worker receives at once to 2 MB, unless the session has a limit of its own.

    Spark counts rows only, and ten thousand long texts may take gigabytes.
    """
    if spark.conf.get(BATCH_LIMIT, None) is None:
        spark.conf.set(BATCH_LIMIT, "2m")


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def staged(frame: DataFrame, label: str) -> DataFrame:
    """The frame written once to the shared scratch folder and read back.

    Later steps read the stored rows, so a lost executor costs one task and
    not the work that made them.
    """
    bound_batches(frame.sparkSession)
    path = scratch_path(frame.sparkSession, label)
    if (passing := _passing.get()) is not None:
        passing.append(path)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def settled(compute: Callable[[], DataFrame], label: str) -> DataFrame:
    """The frame that ``compute`` returns, stored; what was stored on the way to it is deleted.

    So a job of many steps leaves the shared folder with its result alone.
    """
    outer, passing = _passing.get(), []
    try:
        _passing.set(passing)
        frame = compute()
        _passing.set(outer)
        return staged(frame, label)
    finally:
        _passing.set(outer)
        for path in passing:
            remove_own_folder(SparkSession.active(), path)


def commonest(counts: DataFrame, most: int) -> pd.DataFrame:
    """The rows with the greatest ``n``, as many as fit into ``most``.

    Spark first counts the rows by size of ``n``, in steps of five percent.  Only
    the steps that fit as a whole are sent to the driver.
    """
    step = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(1.05)))
    bound, held = None, 0
    for height, rows in sorted(((r[0], r[1]) for r in counts.groupBy(step).count().collect()), reverse=True):
        if held + rows > most:
            break
        bound, held = height, held + rows
    return counts.where(step >= bound if bound is not None else F.lit(False)).toArrow().to_pandas()
