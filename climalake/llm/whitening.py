"""Whitening of embeddings: uncorrelated components of equal variance.

Entries are rounded down to whole steps, so all sums are exact and don't depend
on how the rows are spread.  Cross-products come from bit planes: the lowest bits
of one dimension over 64 rows fill one machine word, the next bits another.  The
number of ones that two planes share, times the weights of their bits, adds up
to the product of their dimensions.
"""

from collections.abc import Iterator
from decimal import Decimal
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climalake.llm.tables import read, staged

STEPS = 64
OFFSET = 1_000_000
COMPONENTS = 32
# Entries beyond this size count as not finite.
LARGEST = 2.0**40

SUMS = "size int, dimension int, n long, total decimal(38,0), low long, high long"
PRODUCTS = "i int, j int, product decimal(38,0)"
POINT = "deviation decimal(38,0), whitened array<double>"
RESULT = "vec_id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and the vector in whole steps (``steps``), without vectors that are null, empty or not finite."""
    return embeddings.where(
        f"size(embedding) > 0 and not exists(embedding, c -> c is null or isnan(c) or abs(c) > {LARGEST}D)"
    ).select("vec_id", F.expr(f"transform(embedding, c -> cast(floor({STEPS} * cast(c as double)) as long) + {OFFSET}L)").alias("steps"))


def _sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count, sum and range of every dimension over the task's vectors, by vector size."""
    found: dict[int, tuple] = {}
    for batch in batches:
        for size, steps in batch["steps"].groupby(batch["steps"].str.len()):
            rows = np.stack(steps.to_numpy())
            n, total, low, high = found.get(size, (0, np.zeros(size, object), rows[0], rows[0]))
            found[size] = n + len(rows), total + rows.sum(0), np.minimum(low, rows.min(0)), np.maximum(high, rows.max(0))
    for size, (n, total, low, high) in found.items():
        yield pd.DataFrame({"size": size, "dimension": range(size), "n": n, "total": [*map(Decimal, map(int, total))], "low": low, "high": high})


def products(rows: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Exact sums of the products of every two columns; ``bits`` says how many bits each column needs."""
    padded = np.zeros((-(-len(rows) // 64) * 64, len(bits)), np.int64)
    padded[: len(rows)] = rows
    column, bit = np.repeat(np.arange(len(bits)), bits), np.concatenate([np.arange(b) for b in bits])
    planes = np.packbits((padded.T[column] >> bit[:, None] & 1).astype(bool), axis=1).view(np.uint64)
    # Sums that might pass 63 bits are added up as Python's integers.
    kind = np.int64 if 2 * max(bits) + len(padded).bit_length() < 63 else object
    weight, begin = np.array([1 << int(b) for b in bit], kind), np.cumsum(bits) - bits
    out = np.zeros((len(bits), len(bits)), kind)
    for plane, at, by in zip(planes, column, weight):
        out[at] += by * np.add.reduceat(weight * np.bitwise_count(planes & plane).sum(1, dtype=np.int64), begin)
    return out


def _products(low: np.ndarray, bits: np.ndarray, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums of products over the task's vectors, each dimension less its minimum."""
    total = np.zeros((len(bits), len(bits)), object)
    for batch in batches:
        if len(batch):
            total += products(np.stack(batch["steps"].to_numpy()) - low, bits)
    i, j = np.triu_indices(len(bits))
    yield pd.DataFrame({"i": i, "j": j, "product": [*map(Decimal, map(int, total[i, j]))]})


def _points(n: int, sums: np.ndarray, low: np.ndarray, high: np.ndarray, turn: np.ndarray, steps: pd.Series) -> pd.DataFrame:
    """Squared distance from the mean, times n squared, and the whitened vector."""
    rows = np.stack(steps.to_numpy()) - low
    fits = len(low) * (n * int(max(high - low))) ** 2 < 2**63
    apart = n * rows.astype(np.int64 if fits else object) - sums.astype(np.int64 if fits else object)
    return pd.DataFrame({
        "deviation": [*map(Decimal, map(int, (apart**2).sum(1)))],
        "whitened": list((rows - (sums / n).astype(float)) @ turn),
    })


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The first principal components of every vector, each scaled to variance 1.

    Takes ``vec_id`` and ``embedding``; other columns are ignored, repeated rows
    count each.  Vectors that are null or empty, hold a null or a value that isn't
    finite (or beyond 2**40), or differ in size from most others are left out.

    Returns a row per vector and component with ``n`` (vectors fitted on),
    ``deviation`` (squared distance from the mean in steps, times ``n`` squared),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of the result is from the identity
    at most).  A component without variance has a null ``whitened``.  The driver
    sees one sum per pair of dimensions.
    """
    spark = embeddings.sparkSession
    result = RESULT.format(kind=embeddings.schema["vec_id"].dataType.simpleString())
    vectors = usable_vectors(embeddings)
    sums = staged(
        vectors.select("steps").mapInPandas(_sums, SUMS).groupBy("size", "dimension")
        .agg(F.sum("n").alias("n"), F.sum("total").cast("decimal(38,0)").alias("total"), F.min("low").alias("low"), F.max("high").alias("high")),
        "vector-sums",
    )
    most = sums.orderBy(F.desc("n"), F.desc("size")).first()
    if most is None:
        return spark.createDataFrame([], result)
    found = sums.where(F.col("size") == most["size"]).orderBy("dimension").toPandas()
    vectors = vectors.where(F.size("steps") == most["size"])
    n, low, high = most["n"], found["low"].to_numpy(), found["high"].to_numpy()
    total = np.array([int(t) for t in found["total"]], object) - n * low.astype(object)
    bits = np.array([max(1, int(r).bit_length()) for r in high - low])

    cross = vectors.select("steps").mapInPandas(partial(_products, low, bits), PRODUCTS)
    variance = np.zeros((len(low), len(low)))
    for i, j, product in cross.groupBy("i", "j").agg(F.sum("product").cast("decimal(38,0)")).collect():
        variance[i, j] = variance[j, i] = (n * int(product) - total[i] * total[j]) / (n * n)
    size, axes = np.linalg.eigh(variance)
    size, axes = size[::-1][:components], axes[:, ::-1][:, :components]
    varies = size > max(size[0], 0) * len(low) * np.finfo(float).eps
    turn = np.where(varies, axes / np.sqrt(np.where(varies, size, 1)), 0)
    error = float(np.abs(turn.T @ variance @ turn - np.diag(varies)).max())

    point = F.pandas_udf(partial(_points, n, total, low, high, turn), POINT, F.PandasUDFType.SCALAR)
    share = F.array(*(F.lit(float(s / variance.trace()) if v else 0.0) for s, v in zip(size, varies)))
    return (
        vectors.select("vec_id", point("steps").alias("point"))
        .select("vec_id", "point.deviation", F.posexplode("point.whitened").alias("no", "whitened"))
        .select(
            "vec_id", (F.col("no") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
            F.when(F.get(share, F.col("no")) > 0, F.col("whitened")).alias("whitened"),
            F.get(share, F.col("no")).alias("explained"), F.lit(error).alias("identity_error"),
        )
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The whitened components of every usable embedding; a deviation that passes 64 bits is null."""
    return whiten(read(spark, folder, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation as long)"))
