"""Exact deduplication of texts with a two-pass Bloom filter."""

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climalake.llm.bloom import column_test, filter_of
from climalake.llm.tables import read, staged

BLANKS = b" \t\n\x0b\x0c\r"


PRINT = [T.StructField("sha256", T.BinaryType()), T.StructField("key", T.LongType()), T.StructField("code_points", T.LongType())]


def _fingerprints(texts: pd.Series) -> pd.DataFrame:
    """SHA-256 of each text without ASCII white space, its first eight bytes, and the text's full length."""
    texts = texts.fillna("")
    digests = [hashlib.sha256(t.encode("utf-8", "replace").translate(None, BLANKS)).digest() for t in texts]
    keys = np.frombuffer(b"".join(d[:8] for d in digests), np.int64)
    return pd.DataFrame({"sha256": digests, "key": keys, "code_points": texts.str.len().astype("int64")})


@F.pandas_udf(T.StructType(PRINT))
def fingerprint(texts: pd.Series) -> pd.DataFrame:
    return _fingerprints(texts)


def mark_copies(documents: DataFrame) -> DataFrame:
    """Every row with the group of equal texts it belongs to and whether it stays.

    Texts are equal when they match after deleting ASCII white space; null
    counts as empty, and all blank texts are one group.  Of a group the longest
    original text stays, then the smallest ``doc_id``; of wholly equal rows one.

    The first pass over the hashes fills a Bloom filter with those that may
    occur twice.  In the second, only rows that hit it are shuffled and grouped;
    the others stay where they are.  Returns ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``sha256``.
    """
    rows = staged(
        documents.select("doc_id", fingerprint("text").alias("print"))
        .select("doc_id", "print.*", F.monotonically_increasing_id().alias("row")),
        "fingerprints",
    )
    repeated = column_test(filter_of(rows, "key", at_least=2))
    marked = rows.withColumn("repeated", repeated("key"))
    single = marked.where(~F.col("repeated")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "sha256",
    )
    several = marked.where("repeated")
    groups = several.groupBy("sha256").agg(
        F.min(F.struct(-F.col("code_points"), "doc_id", "row")).alias("best"), F.count("*").alias("group_size"),
    )
    grouped = several.join(groups, "sha256").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "sha256",
    )
    return single.unionByName(grouped)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: the document that stands for its text, and whether it is that one."""
    return mark_copies(read(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("sha256")).alias("text_sha256"),
    )


def drop_copies(documents: DataFrame) -> DataFrame:
    """The documents without exact copies, with their columns; the same rows stay as in ``mark_copies``.

    No text is stored.  Both passes read the documents, and only those whose
    hash may occur twice are shuffled, one of each group per task.
    """
    repeated = filter_of(documents.select(fingerprint("text").alias("print")).select("print.key"), "key", at_least=2)

    @F.pandas_udf(T.StructType([*PRINT, T.StructField("repeated", T.BooleanType())]))
    def compared(texts: pd.Series) -> pd.DataFrame:
        prints = _fingerprints(texts)
        return prints.assign(repeated=repeated(prints["key"].to_numpy()))

    marked = documents.select(F.struct(*documents.columns).alias("carried"), compared("text").alias("print"))
    marked = marked.select("carried", "print.*")
    order = F.struct(-F.col("code_points"), "carried.doc_id", F.xxhash64("carried.text"))
    longest = marked.where("repeated").groupBy("sha256").agg(F.min_by("carried", order).alias("carried"))
    return marked.where(~F.col("repeated")).select("carried.*").unionByName(longest.select("carried.*"))
