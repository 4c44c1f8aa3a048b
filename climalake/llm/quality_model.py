"""Text quality by attention over passages, learnt from labels of whole documents."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climalake.llm.tables import read
from climalake.llm.words import mix, windows, word_edges, word_hashes

PASSAGE_WORDS = 64
# The model is fitted on at most this many labelled documents, chosen by a hash of the id.
TRAINING_DOCUMENTS = 20_000
HIDDEN, GATE, EPOCHS, BAGS, RATE = 16, 8, 25, 128, 0.01
KEEP_FROM = 0.3

# Kinds of bytes whose shares describe a passage.
KINDS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".!?", "pause": b",;:'\"()-",
         "mark": b"#*$%&|<>@=_~^\\/[]{}+`", "line": b"\n", "blank": b" \t\r\x0b\x0c"}
KIND_OF = np.zeros(256, np.int64)
for _number, _bytes in enumerate(KINDS.values(), 1):
    KIND_OF[list(_bytes)] = _number
FEATURES = len(KINDS) + 7


def encode_passages(text: str | None) -> np.ndarray:
    """One row of style features for every 64 words; a text without words is one row of zeros."""
    data = (text or "").encode("utf-8", "replace")
    starts, ends = word_edges(data)
    if not len(starts):
        return np.zeros((1, FEATURES), np.float32)
    first = np.arange(0, len(starts), PASSAGE_WORDS)
    words = np.diff(np.append(first, len(starts)))
    begin = starts[first]
    chars = np.diff(np.append(begin, len(data)))
    place = np.repeat(np.arange(len(first)), chars)
    kinds = np.bincount(place * 8 + KIND_OF[np.frombuffer(data, np.uint8)[begin[0] :]], minlength=8 * len(first))
    share = kinds.reshape(-1, 8)[:, 1:] / chars[:, None]
    hashes = word_hashes(text)
    _, which, times = np.unique(windows(hashes, 3), return_inverse=True, return_counts=True)
    repeated = np.append(times[which] > 1, np.zeros(len(hashes) - len(which), bool))
    slot = np.repeat(np.arange(len(first)), words)
    distinct = np.bincount(np.unique(mix(hashes) >> np.uint64(24) | (slot.astype(np.uint64) << np.uint64(40))) >> np.uint64(40), minlength=len(first))
    length = ends - starts
    marked = KIND_OF[np.frombuffer(data, np.uint8)[ends - 1]] == 5
    by_word = [np.add.reduceat(x.astype(float), first) / words for x in (repeated, length, length == 1, marked)]
    return np.column_stack(
        [np.sqrt(share), *by_word, distinct / words, np.log1p(words), np.full(len(first), np.log1p(len(starts)))]
    ).astype(np.float32)


class PassageAttention:
    """Scores a bag of passages by a gated-attention average of their hidden vectors."""

    def __init__(self, bags: list[np.ndarray], labels: np.ndarray):
        rows = np.concatenate(bags) if bags else np.zeros((1, FEATURES))
        rng = np.random.default_rng(5)
        shapes = {"in": (FEATURES, HIDDEN), "b": (HIDDEN,), "tanh": (HIDDEN, GATE), "gate": (HIDDEN, GATE),
                  "attend": (GATE,), "out": (HIDDEN,), "c": (1,)}
        self.mean, self.spread = rows.mean(0), rows.std(0) + 1e-3
        self.w = {k: rng.normal(0, 1 / np.sqrt(s[0]), s) if k not in "bc" else np.zeros(s) for k, s in shapes.items()}
        moments = {k: (np.zeros(s), np.zeros(s)) for k, s in shapes.items()}
        step = 0
        for _ in range(EPOCHS if bags else 0):
            for chosen in np.array_split(rng.permutation(len(bags)), max(1, len(bags) // BAGS)):
                step += 1
                for k, g in self.gradients([bags[i] for i in chosen], labels[chosen]).items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    self.w[k] -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def forward(self, bags: list[np.ndarray]) -> dict[str, np.ndarray]:
        w, sizes = self.w, np.array([len(b) for b in bags])
        first = np.cumsum(sizes) - sizes
        x = np.clip((np.concatenate(bags) - self.mean) / self.spread, -8, 8)
        h = np.tanh(x @ w["in"] + w["b"])
        t, g = np.tanh(h @ w["tanh"]), 1 / (1 + np.exp(-h @ w["gate"]))
        logit = (t * g) @ w["attend"]
        weight = np.exp(logit - np.repeat(np.maximum.reduceat(logit, first), sizes))
        weight /= np.repeat(np.add.reduceat(weight, first), sizes)
        z = np.add.reduceat(weight[:, None] * h, first)
        p = 1 / (1 + np.exp(-np.clip(z @ w["out"] + w["c"], -30, 30)))
        return {"x": x, "h": h, "t": t, "g": g, "a": weight, "z": z, "p": p, "first": first, "sizes": sizes}

    def gradients(self, bags: list[np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the log loss, averaged over the bags."""
        w, f = self.w, self.forward(bags)
        error = (f["p"] - labels) / len(bags)
        dz = np.repeat(error, f["sizes"])[:, None] * w["out"]
        da = (dz * f["h"]).sum(1)
        dl = f["a"] * (da - np.repeat(np.add.reduceat(f["a"] * da, f["first"]), f["sizes"]))
        dt = dl[:, None] * w["attend"] * f["g"] * (1 - f["t"] ** 2)
        dg = dl[:, None] * w["attend"] * f["t"] * f["g"] * (1 - f["g"])
        dh = (f["a"][:, None] * dz + dt @ w["tanh"].T + dg @ w["gate"].T) * (1 - f["h"] ** 2)
        return {"in": f["x"].T @ dh, "b": dh.sum(0), "tanh": f["h"].T @ dt, "gate": f["h"].T @ dg,
                "attend": (f["t"] * f["g"]).T @ dl, "out": f["z"].T @ error, "c": error.sum(keepdims=True)}


def score_quality(documents: DataFrame, labels: DataFrame, teaches, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """A ``score`` from 0 to 1 for every document, higher where label 1 is likelier.

    Only the text counts.  ``teaches`` is a condition on ``doc_id`` that rows of
    ``labels`` (``doc_id``, ``quality``) must meet to be learnt from; rows without
    a label are passed over, and without any row every text scores one half.
    Null, empty and blank texts are scored as one empty passage.  Returns
    ``carried``, a struct of the ``carry`` columns, and the score.
    """

    @F.pandas_udf("array<float>")
    def passages(texts: pd.Series) -> pd.Series:
        return pd.Series([encode_passages(t).ravel() for t in texts])

    chosen = labels.where(teaches).where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    rows = (
        documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select("doc_id", F.xxhash64("text").alias("text_key"), passages("text").alias("passages"), "quality").toPandas()
        .sort_values(["doc_id", "text_key"])
    )
    model = PassageAttention([np.reshape(x, (-1, FEATURES)) for x in rows["passages"]], rows["quality"].to_numpy(float))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.forward([encode_passages(t) for t in texts])["p"]) if len(texts) else pd.Series([], dtype=float)

    return documents.select(F.struct(*carry).alias("carried"), F.col("doc_id").alias("id"), score("text").alias("score"))


IS_HELD_OUT = "coalesce(crc32(cast({} as string)) % 5 = 0, false)"


def scored_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents; a fifth of them, by hash of the id, teaches nothing."""
    scored = score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"), "not " + IS_HELD_OUT.format("doc_id"))
    return scored.select(
        "carried.doc_id", F.expr(IS_HELD_OUT.format("id")).alias("held_out"), "score",
        (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"),
    )


def drop_poor(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the model doesn't reject, with their columns."""
    scored = score_quality(documents, labels, "not " + IS_HELD_OUT.format("doc_id"), tuple(documents.columns))
    return scored.where(F.col("score") >= KEEP_FROM).select("carried.*")
