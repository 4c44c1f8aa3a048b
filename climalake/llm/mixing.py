"""Mixing of sources to target weights by Sainte-Laguë apportionment."""

import heapq
import math
from collections.abc import Sequence
from itertools import cycle

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climalake.llm.tables import read, staged
from climalake.llm.words import count_words, word_edges

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 64
SHARD_WORDS = 20_000_000


@F.pandas_udf(T.LongType())
def n_words(texts: pd.Series) -> pd.Series:
    return texts.map(count_words, na_action=None).astype("int64")


def sainte_lague(votes: Sequence[float], seats: int) -> list[int]:
    """Seats for each party: the ``seats`` highest quotients votes / 1, 3, 5, ... win one each.

    Equal quotients go to the earlier party.
    """
    total, parties = sum(votes), len(votes)
    if not total:
        return [0] * parties
    # All quotients above some bound win; the heap hands out the last few seats.
    scale = max(0.0, seats - parties / 2 - 1) / total
    won = [max(0, math.floor(v * scale + 0.5)) for v in votes]
    queue = [(-v / (2 * n + 1), i) for i, (v, n) in enumerate(zip(votes, won)) if v > 0]
    heapq.heapify(queue)
    for _ in range(seats - sum(won)):
        _, i = queue[0]
        won[i] += 1
        heapq.heapreplace(queue, (-votes[i] / (2 * won[i] + 1), i))
    return won


def target_words(sizes: Sequence[int], weights: Sequence[float]) -> list[float]:
    """Words each source should give: shares of all words by weight, at most three times its own.

    What a full source can't take is shared by weight among the others.
    """
    targets: dict[int, float] = {}
    while len(targets) < len(sizes):
        open_ = [i for i in range(len(sizes)) if i not in targets]
        left = max(0.0, sum(sizes) - sum(targets.values()))
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > MOST_REPEATS * sizes[i]]
        targets |= {i: float(MOST_REPEATS * sizes[i]) for i in full} or {i: unit * weights[i] for i in open_}
    return [targets[i] for i in range(len(sizes))]


def mix_sources(
    documents: DataFrame, carry: tuple[str, ...] = ("doc_id",), weights: Sequence[float] = WEIGHTS,
    block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, seed: int = 42,
) -> DataFrame:
    """Every document with the pieces of it that the mix takes.

    Sources in code-point order, null last, take the ``weights`` in turn.  Each
    source is split into shards of about ``shard_words`` words.  Blocks of
    ``block_words`` words go to sources, then to the shards of each source, by
    highest quotients.  A shard lines its documents up in seeded order and gives
    whole rounds plus one run of blocks from a seeded start.  So no document is
    taken more than three times, and only the ends of a run cut a document.

    The driver sees one row per source and per shard.  Returns ``carried`` (a
    struct of the ``carry`` columns), ``size``, ``source_size``, ``target`` and
    ``pieces``: the taken ranges of words, repeats included.  Null and blank
    texts have no words and no pieces; a table without words gives none at all.
    """
    spark = documents.sparkSession
    rows = staged(
        documents.select(
            F.struct(*carry).alias("carried"), "source", n_words("text").alias("size"),
            F.xxhash64(F.lit(seed), "doc_id").alias("place"), F.monotonically_increasing_id().alias("row"),
        ),
        "sizes",
    )
    totals = [tuple(r) for r in rows.groupBy("source").agg(F.sum("size")).collect()]
    totals.sort(key=lambda r: (r[0] is None, r[0]))
    targets = target_words([n for _, n in totals], [w for w, _ in zip(cycle(weights), totals)])
    sources = spark.createDataFrame(
        [(s, i, n, t, max(1, math.ceil(n / shard_words))) for i, ((s, n), t) in enumerate(zip(totals, targets))],
        "source string, source_no int, source_size long, target double, shards int",
    )
    placed = rows.alias("r").join(sources.alias("s"), F.expr("r.source <=> s.source")).drop("source")
    placed = placed.withColumn("shard", F.expr("cast(pmod(place, shards) as int)"))

    shards = [tuple(r) for r in placed.groupBy("source_no", "shard").agg(F.sum("size")).collect()]
    blocks = sainte_lague(targets, round(sum(targets) / block_words))
    plan = []
    for i, quota in enumerate(blocks):
        own = sorted((shard, n) for s, shard, n in shards if s == i)
        for (shard, n), given in zip(own, sainte_lague([n for _, n in own], quota)):
            rounds, rest = divmod(min(given * block_words, MOST_REPEATS * n), n) if n else (0, 0)
            start = hash((seed, i, shard)) % math.ceil(n / block_words) * block_words if n else 0
            plan.append((i, shard, n, rounds, rest, start))
    quotas = spark.createDataFrame(plan, "source_no int, shard int, words long, rounds long, rest long, start long")

    line = Window.partitionBy("source_no", "shard").orderBy("place", "row")
    run = "struct(greatest(0L, {0} - before) as begin, least(size, {0} + rest - before) as end)"
    return (
        placed.withColumn("before", F.sum("size").over(line) - F.col("size"))
        .join(quotas, ["source_no", "shard"])
        .withColumn("pieces", F.expr(
            f"filter(concat(array_repeat(struct(0L as begin, size as end), cast(rounds as int)),"
            f" array({run.format('start')}, {run.format('(start - words)')})), p -> p.end > p.begin)"
        ))
        .select("carried", "size", "source_size", "target", "pieces")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size and target."""
    return mix_sources(read(spark, folder, "documents")).select(
        "carried.doc_id", "size", "source_size", "target",
        F.expr("aggregate(pieces, 0L, (n, p) -> n + p.end - p.begin)").alias("taken"),
    )


@F.pandas_udf(T.StringType())
def word_range(texts: pd.Series, begin: pd.Series, end: pd.Series) -> pd.Series:
    """The text from its word number ``begin`` up to ``end``, inner white space unchanged."""
    out = []
    for text, a, b in zip(texts, begin, end):
        data = text.encode("utf-8", "replace")
        starts, ends = word_edges(data)
        out.append(data[starts[a] : ends[b - 1]].decode())
    return pd.Series(out)


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix as documents: one row per taken piece, so repeated documents come repeatedly."""
    taken = mix_sources(documents, tuple(documents.columns)).select("carried", "size", F.explode("pieces").alias("piece"))
    whole = F.expr("piece.end - piece.begin = size")
    cut = (
        taken.where(~whole)
        .select("carried.*", word_range("carried.text", "piece.begin", "piece.end").alias("_cut"))
        .withColumn("text", F.col("_cut"))
        .drop("_cut")
    )
    if "n_chars" in documents.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return taken.where(whole).select("carried.*").unionByName(cut)
