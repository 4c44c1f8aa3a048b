"""Jaccard join of texts on word shingles, with prefix filters under several token orders."""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climalake.llm.bloom import column_test, filter_of
from climalake.llm.components import components
from climalake.llm.tables import commonest, read, settled, staged
from climalake.llm.words import windows, word_hashes

WIDTH, PERCENT = 3, 90
# The first order ranks shingles by the commonest words and shingles; these bound its table.
RANKED_WORDS, RANKED_SHINGLES = 65_536, 131_072
COUNTED_FROM, SPAN_WORDS = 3, 1_000_000
# Shingles of a set are counted in so many buckets; the counts of similar sets are close.
BUCKETS = 64


def prefix_length(n, percent: int):
    """How many first tokens of a set of n must hold one that a similar set has among its first too."""
    return n - -(-percent * n // 100) + 1


def _frequent(width: int):
    """Words and shingles that come several times in a run of texts of about ``SPAN_WORDS`` words, with their counts."""

    def often(kind: str, hashes: list[np.ndarray]) -> pd.DataFrame:
        token, n = np.unique(np.concatenate([np.empty(0, np.uint64), *hashes]), return_counts=True)
        return pd.DataFrame({"kind": kind, "token": token.view(np.int64), "n": n})[n >= COUNTED_FROM]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: list[np.ndarray] = []
        for batch in chain(batches, [None]):
            if batch is not None:
                words += [word_hashes(t) for t in batch["text"]]
            if batch is None or sum(map(len, words)) >= SPAN_WORDS:
                yield often("word", words)
                yield often("shingle", [np.unique(windows(w, width)) for w in words])
                words = []

    return count


def token_order(documents: DataFrame, width: int) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Hashes, in order, and weights of the commonest words and shingles of all texts."""
    counts = staged(
        documents.select("text").mapInPandas(_frequent(width), "kind string, token long, n long")
        .groupBy("kind", "token").agg(F.sum("n").alias("n")), "frequent",
    )
    order = {}
    for kind, most in (("word", RANKED_WORDS), ("shingle", RANKED_SHINGLES)):
        top = commonest(counts.where(F.col("kind") == kind).drop("kind"), most)
        token, n = top["token"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.float64)
        rank = np.argsort(token)
        order[kind] = token[rank], (np.log2(n) if kind == "word" else 1000 + n)[rank]
    return order


def _weights(table: tuple[np.ndarray, np.ndarray], tokens: np.ndarray) -> np.ndarray:
    """Table weights of the tokens, 0 for those that it lacks."""
    known, weight = table
    if not len(known):
        return np.zeros(len(tokens))
    at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
    return np.where(known[at] == tokens, weight[at], 0)


def rare_first(text: str | None, width: int, order: dict) -> np.ndarray:
    """The distinct shingles of a text: rare words first, shingles common to many texts last."""
    words = word_hashes(text)
    runs = windows(words, width)
    shingles, first = np.unique(runs, return_index=True)
    word = np.concatenate([[0], np.cumsum(_weights(order["word"], words))])
    span = min(width, len(words))
    weight = (word[span:] - word[: len(word) - span])[first] if len(words) else np.empty(0)
    common = _weights(order["shingle"], shingles)
    return shingles[np.lexsort((shingles, np.where(common > 0, common, np.round(weight, 3))))]


def profiled(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Size, prefix, bucket counts and hash (``node``) of every text's set of shingles; ``text_key`` finds the text again."""
    order = documents.sparkSession.sparkContext.broadcast(token_order(documents, width))

    @F.pandas_udf("node long, n long, prefix array<long>, buckets array<short>")
    def profile(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            ranked = rare_first(text, width, order.value)
            node = np.uint64(xxhash.xxh3_64_intdigest(np.sort(ranked).tobytes())).view(np.int64)
            buckets = np.bincount((ranked % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
            prefix = ranked[: prefix_length(len(ranked), percent)].view(np.int64)
            rows.append((node, len(ranked), prefix, np.minimum(buckets, 32_767).astype(np.int16)))
        return pd.DataFrame(rows, columns=["node", "n", "prefix", "buckets"])

    return staged(
        documents.select("doc_id", F.xxhash64("text").alias("text_key"), profile("text").alias("p"))
        .select("doc_id", "text_key", "p.*"), "profiles",
    )


def _similar(n: Column, m: Column, overlap: Column, percent: int) -> Column:
    return 100 * overlap >= percent * (n + m - overlap)


def _close(x: str, y: str, percent: int) -> Column:
    """False if the bucket counts of two sets differ by more than those of similar sets can."""
    apart = F.expr(f"aggregate(zip_with({x.format('buckets')}, {y.format('buckets')}, (p, q) -> abs(int(p) - int(q))), 0, (n, d) -> n + d)")
    return (100 + percent) * apart <= (100 - percent) * (F.col(x.format("n")) + F.col(y.format("n")))


def linked(pairs: DataFrame, nodes: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the candidate pairs ``a``, ``b`` whose sets are similar.

    Sets whose bucket counts differ by more than two similar sets can are passed
    over before any text is read.  A pair must share a prefix token under two more orders, by rising and by
    falling hash, before its sets are intersected.  Only texts in some pair are
    read again; a Bloom filter holds back the others before the shuffle.
    """

    @F.pandas_udf("array<long>")
    def shingle_set(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(windows(word_hashes(t), width)).view(np.int64) for t in texts])

    x, y = (nodes.select(F.col("node").alias(end), F.col("n").alias(f"n_{end}"), F.col("buckets").alias(f"buckets_{end}")) for end in ("a", "b"))
    pairs = staged(pairs.join(x, "a").join(y, "b").where(_close("{}_a", "{}_b", percent)).select("a", "b"), "pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = staged(nodes.select("node", "text_key").join(ends, "node"), "wanted")
    may_be = column_test(filter_of(wanted, "text_key"))
    texts = documents.select(F.xxhash64("text").alias("text_key"), "text").where(may_be("text_key"))
    texts = texts.groupBy("text_key").agg(F.first("text").alias("text")).join(wanted, "text_key")
    sets = staged(texts.select("node", shingle_set("text").alias("s")), "sets")
    a, b = (sets.select(F.col("node").alias(end), F.col("s").alias(f"s_{end}")) for end in ("a", "b"))
    length = {end: (F.size(f"s_{end}") - F.ceil(F.lit(percent) * F.size(f"s_{end}") / 100) + 1).cast("int") for end in ("a", "b")}
    rising = F.arrays_overlap(*(F.slice(f"s_{end}", F.lit(1), n) for end, n in length.items()))
    falling = F.arrays_overlap(*(F.slice(f"s_{end}", -n, n) for end, n in length.items()))
    common = F.size(F.array_intersect("s_a", "s_b"))
    return (
        pairs.join(a, "a").join(b, "b").where(rising & falling)
        .where(_similar(F.size("s_a"), F.size("s_b"), common, percent)).select("a", "b")
    )


def near_duplicates(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Every document with the size of its shingle set and the group of similar texts it is in.

    Two texts link when their sets of ``width``-word shingles overlap by
    ``percent`` of their union; ``component_id`` is the smallest ``doc_id`` that
    links lead to.  A text of fewer words is one shingle.  Null and blank texts
    link with nothing.

    Texts with equal sets are one node.  Nodes that share a prefix token, rare
    ones first, are candidates.  Of each token's nodes all are first compared
    with the one that has it earliest, which joins most copies; then only nodes
    still apart from that one are compared with the others outside their own
    component.  So large groups of near copies need no comparison of all pairs,
    and no link between components is missed.
    """

    def named() -> DataFrame:
        grouped = _grouped(documents.select("doc_id", "text"), width, percent)
        smallest = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("smallest"))
        return grouped.join(smallest, "group", "left").select(
            "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id")
        )

    return settled(named, "groups")


def _grouped(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Every document's id, hash of its text and size of its set, and a hash for its group unless it has no words."""
    profiles = profiled(documents, width, percent)
    sets = profiles.where("n > 0").groupBy("node").agg(*(F.first(c).alias(c) for c in ("text_key", "n", "prefix", "buckets")))
    # Prefixes are the bulk of it and needed only here, so they aren't stored again.
    nodes = staged(sets.drop("prefix"), "nodes")
    tokens = sets.select("node", "n", F.posexplode("prefix").alias("at", "token")).repartition("token")
    hubs = tokens.groupBy("token").agg(
        F.min(F.struct("at", "node", "n")).alias("hub"), F.count("*").alias("c"), F.sum(F.col("node").cast("decimal(38,0)")).alias("all"),
    )
    # A shared passage gives many tokens with the same nodes; the first in order stands for all.
    hubs = hubs.where("c > 1").groupBy("c", "all").agg(F.min(F.struct("hub", "token")).alias("first")).select("first.*")
    shared = staged(tokens.join(hubs, "token"), "shared-tokens")

    # Of the first token two sets have in common, what follows it bounds their overlap.
    def may_link(x: str, y: str) -> Column:
        rest = F.least(F.col(f"{x}.n") - F.col(f"{x}.at"), F.col(f"{y}.n") - F.col(f"{y}.at"))
        return _similar(F.col(f"{x}.n"), F.col(f"{y}.n"), rest, percent)

    with_hub = shared.alias("x").where(F.expr("node <> hub.node") & may_link("x", "hub"))
    with_hub = with_hub.select(F.col("node").alias("a"), F.col("hub.node").alias("b")).distinct()
    stars = settled(lambda: linked(with_hub, nodes, documents, width, percent), "stars")
    label = components(stars)
    own = label.select("node", F.col("label").alias("own"))
    of_hub = label.select(F.col("node").alias("hub_node"), F.col("label").alias("theirs"))
    placed = staged(
        shared.withColumn("hub_node", F.col("hub.node")).join(own, "node", "left").join(of_hub, "hub_node", "left")
        .join(nodes.select("node", "buckets"), "node")
        .select("token", "node", "n", "at", "buckets", "hub_node", F.coalesce("own", "node").alias("own"), F.coalesce("theirs", "hub_node").alias("theirs")),
        "placed-tokens",
    )
    apart = placed.where("own <> theirs").alias("x").join(
        placed.where("node <> hub_node").alias("y"),
        F.expr("x.token = y.token and x.own <> y.own") & may_link("x", "y") & _close("x.{}", "y.{}", percent),
    )
    others = apart.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
    label = components(stars.unionByName(linked(others, nodes, documents, width, percent)))

    return profiles.join(label, "node", "left").select(
        "doc_id", "text_key", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.coalesce("label", "node")).alias("group")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read(spark, folder, "documents"))


def drop_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of similar texts, the one with the smallest ``doc_id``.

    A missing ``doc_id`` comes last; of rows that share it, the hash of the text
    decides, and of rows with one text any stays.  Texts without words all stay.
    """
    grouped = settled(lambda: _grouped(documents.select("doc_id", "text"), width, percent), "groups")
    rows = grouped.where("group is not null").groupBy("group", "doc_id", "text_key").agg(F.count("*").alias("times"))
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_key", "times")
    first = rows.groupBy("group").agg(F.min(order).alias("first")).select("first.doc_id", "first.text_key", "first.times")
    blank = grouped.where("group is null").select("doc_id", "text_key", F.lit(1).cast("long").alias("times")).distinct()
    first = first.unionByName(blank)

    def those(keys: DataFrame) -> DataFrame:
        return documents.alias("d").join(
            keys.alias("f"), F.expr("d.doc_id <=> f.doc_id and xxhash64(d.text) = f.text_key"), "left_semi"
        )

    repeated = first.where("times > 1")
    if repeated.isEmpty():
        return those(first)
    one = those(repeated).select(F.struct(*documents.columns).alias("carried"))
    one = one.groupBy("carried.doc_id", F.xxhash64("carried.text").alias("text_key")).agg(F.first("carried").alias("carried"))
    return those(first.where("times = 1")).unionByName(one.select("carried.*"))
