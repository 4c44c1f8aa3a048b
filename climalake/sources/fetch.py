"""The fetch stage: send requests from executors and land the answers.

Requests are a DataFrame; each task sends its share with a bounded timeout
and returns status, body and fetch clock, so concurrency is the number of
partitions.  Fetching is a side effect, so answers are landed once as a table
and every later step reads that table; a retried task only repeats idempotent
GETs.  The transport is injectable so tests and offline runs need no network.
"""

from __future__ import annotations

import datetime as dt
import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from zoneinfo import ZoneInfo

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climalake import defaults as D

Transport = Callable[[str, float], tuple[int, str]]


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """GET a URL; HTTP errors keep their status and body, transport failures get status 0."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return int(resp.status), resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return int(err.code), err.read().decode("utf-8", errors="replace")
    except Exception as err:  # any transport failure is landed, not raised
        return 0, f"{type(err).__name__}: {err}"


def _clock(zone: str) -> str:
    return dt.datetime.now(ZoneInfo(zone)).replace(tzinfo=None).isoformat(timespec="microseconds")


def fetch(
    requests: DataFrame,
    transport: Transport | None = None,
    timeout: float = D.HTTP_TIMEOUT_SECONDS,
    partitions: int | None = None,
    zone: str = D.REQUEST_TIME_ZONE,
) -> DataFrame:
    """Add ``status``, ``body`` and ``fetched_at`` to every request row.

    Requests are spread over ``partitions`` tasks (default: the session's
    parallelism), which bounds how many run at once against a rate-limited
    service.  ``fetched_at`` is the clock of the request zone at fixed width
    with microseconds, so text order is time order.
    """
    send = transport or http_get
    out_schema = T.StructType(
        requests.schema.fields
        + [
            T.StructField("status", T.IntegerType()),
            T.StructField("body", T.StringType()),
            T.StructField("fetched_at", T.StringType()),
        ]
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            answers = [(*send(u, timeout), _clock(zone)) for u in pdf["url"]]
            yield pdf.assign(
                status=pd.array([a[0] for a in answers], dtype="Int32"),
                body=[a[1] for a in answers],
                fetched_at=[a[2] for a in answers],
            )

    tasks = partitions or requests.sparkSession.sparkContext.defaultParallelism
    return requests.repartition(tasks).mapInPandas(run, out_schema)


def with_response_ids(fetched: DataFrame, run_id: str) -> DataFrame:
    """A stable 63-bit response id per request of one run."""
    return fetched.withColumn(
        "respuesta_id", F.abs(F.xxhash64(F.lit(run_id), F.col("ciudad_id"), F.col("url"))).cast("long")
    )


# Code in this module runs inside Python workers; shipping it by value means
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
