"""Text scores from a log-bilinear neural language model trained by noise-contrastive estimation."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climalake.llm.tables import commonest, read, staged
from climalake.llm.words import mix, word_endings, word_hashes

# Stands for the end of a text; no word has this hash but by chance.
END = np.uint64(0)
# The commonest words are units of the model; other words are dealt to units by their ending.
WORD_UNITS, ENDING_UNITS = 384, 128
UNITS = WORD_UNITS + ENDING_UNITS
DIMENSIONS, NOISE, BATCH, RATE = 24, 64, 8192, 0.05
# Pairs of pieces whose sums are worked out together.
PAIRS = 65_536
# So many words within the units have vectors of their own, times the square root of the training tokens.
WORDS_BY_ROOT = 2
# Counts of at least this many words travel to the workers, those of the others are joined.
COUNTED_WORDS = 262_144


def tokens_of(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with the end of the text, and for each the unit it has unless it is one of the commonest."""
    ending = mix(word_endings(text)) % np.uint64(ENDING_UNITS)
    return np.append(word_hashes(text), END), np.append(ending.astype(np.int64) + WORD_UNITS, WORD_UNITS)


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            tokens, units = map(np.concatenate, zip(*map(tokens_of, batch["text"])))
            token, first, n = np.unique(tokens, return_index=True, return_counts=True)
            yield pd.DataFrame({"token": token.view(np.int64), "unit": units[first], "n": n})


@dataclass
class Vocabulary:
    """Counts of common words, sorted by hash, and what the model needs to know of the rest.

    A word's piece is its row in the model: a unit for the commonest, then unit
    by unit the piece that all rare words of the unit share (``rest``) and those
    of its words with vectors of their own.
    """

    token: np.ndarray
    count: np.ndarray
    piece: np.ndarray
    total: int
    distinct: int
    piece_total: np.ndarray
    rest: np.ndarray
    rest_distinct: np.ndarray

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each token in the table, and whether it is there."""
        if not len(self.token):
            return np.zeros(len(tokens), np.int64), np.zeros(len(tokens), bool)
        at = np.minimum(np.searchsorted(self.token, tokens), len(self.token) - 1)
        return at, self.token[at] == tokens


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The words with the highest counts, and totals over all words."""
    size, kinds = np.zeros(UNITS, np.int64), np.zeros(UNITS, np.int64)
    for u, total, distinct in counts.groupBy("unit").agg(F.sum("n"), F.count("*")).collect():
        size[u], kinds[u] = total, distinct
    whole = int(size.sum()), int(kinds.sum())
    within = int(WORDS_BY_ROOT * whole[0] ** 0.5)
    top = commonest(counts, max(COUNTED_WORDS, WORD_UNITS + within))
    token, n = top["token"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    unit = top["unit"].to_numpy(np.int64)
    ranked = np.lexsort((token, -n, token != END))
    first, more = ranked[:WORD_UNITS], ranked[WORD_UNITS : WORD_UNITS + within]
    np.subtract.at(size, unit[first], n[first])
    np.subtract.at(kinds, unit[first], 1)
    size[: len(first)] = n[first]

    more = more[np.argsort(unit[more], kind="stable")]
    ending = unit - WORD_UNITS
    own = np.bincount(ending[more], minlength=ENDING_UNITS)
    rest = UNITS + np.arange(ENDING_UNITS) + np.cumsum(own) - own
    piece = rest[ending]
    piece[more] = UNITS + np.arange(len(more)) + ending[more] + 1
    piece[first] = np.arange(len(first))
    sizes = np.concatenate([size, np.zeros(ENDING_UNITS + len(more), np.int64)])
    sizes[piece[more]] = n[more]
    sizes[rest] = size[WORD_UNITS:]
    np.subtract.at(sizes, rest[ending[more]], n[more])
    order = np.argsort(token)
    return Vocabulary(token[order], n[order], piece[order], *whole, sizes, rest, kinds[WORD_UNITS:] - own)


def shares(sizes: np.ndarray) -> np.ndarray:
    """Add-one shares of the units, then those of the pieces within units; each part sums to one."""
    return np.concatenate([(part + 1.0) / (part + 1.0).sum() for part in (sizes[:UNITS], sizes[UNITS:])])


def unit_of(pieces: np.ndarray, rest: np.ndarray) -> np.ndarray:
    return np.where(pieces < UNITS, pieces, WORD_UNITS - 1 + np.searchsorted(rest, pieces, "right"))


def _positions(texts: pd.Series) -> np.ndarray:
    """Rows of two previous pieces and the next one, for every token of the texts."""
    rows = []
    for pieces in texts:
        padded = np.concatenate([[0, 0], pieces])
        rows.append(np.stack([padded[1:-1], padded[:-2], padded[2:]]))
    return np.concatenate(rows, 1).astype(np.int64)


def initial(unigram: np.ndarray) -> dict[str, np.ndarray]:
    """A model that gives every unit and piece its share in the corpus, whatever comes before."""
    vectors = np.random.default_rng(7).normal(0, 0.3, (len(unigram), DIMENSIONS))
    model = {"seen": vectors, "near": np.eye(DIMENSIONS), "far": np.eye(DIMENSIONS) / 2,
             "next": np.zeros((len(unigram), DIMENSIONS)), "bias": np.log(unigram)}
    return {k: v.astype(np.float32) for k, v in model.items()}


def _added(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different rows, and the values summed by row."""
    order = np.argsort(rows, kind="stable")
    ordered = rows[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    return ordered[first], np.add.reduceat(values[order], first)


def _learn(model: dict[str, np.ndarray], gained: dict[str, np.ndarray], name: str, rows, gradient: np.ndarray) -> None:
    """One Adagrad step of some rows of a table."""
    gained[name][rows] += gradient**2
    model[name][rows] -= RATE * gradient / np.sqrt(gained[name][rows] + 1e-8)


def contrast(
    model: dict[str, np.ndarray], gained: dict[str, np.ndarray], unigram: np.ndarray, among: slice,
    context: np.ndarray, target: np.ndarray, rng,
) -> np.ndarray:
    """Tell the true next units, or pieces within units, from noise drawn from their unigram shares.

    Returns the gradient of the contexts.
    """
    noise = among.start + rng.choice(among.stop - among.start, NOISE, p=unigram[among])
    odds = np.log(NOISE * unigram[np.append(target, noise)]).astype(np.float32)
    vectors, others, n = model["next"][target], model["next"][noise], np.float32(len(target))
    true = -1 / (1 + np.exp((context * vectors).sum(1) + model["bias"][target] - odds[: len(target)])) / n
    false = 1 / (1 + np.exp(-(context @ others.T + model["bias"][noise] - odds[len(target) :]))) / n
    pull = true[:, None] * vectors + false @ others
    ahead = np.concatenate([true[:, None] * context, false.T @ context]), np.concatenate([true, false.sum(0)])
    rows, ahead = _added(np.concatenate([target, noise]), np.column_stack(ahead))
    _learn(model, gained, "next", rows, ahead[:, :-1])
    _learn(model, gained, "bias", rows, ahead[:, -1])
    return pull


def learn_from(
    model: dict[str, np.ndarray], gained: dict[str, np.ndarray], unigram: np.ndarray, rest: np.ndarray, at: np.ndarray, rng
) -> None:
    """One step on some positions: the next unit of each, and the piece within it where it has several."""
    near, far, piece = at
    seen_near, seen_far = model["seen"][near], model["seen"][far]
    context = seen_near @ model["near"] + seen_far @ model["far"]
    pull = contrast(model, gained, unigram, slice(0, UNITS), context, unit_of(piece, rest), rng)
    within = np.flatnonzero(piece >= UNITS)
    if len(within):
        pull[within] += contrast(model, gained, unigram, slice(UNITS, len(unigram)), context[within], piece[within], rng)
    behind = _added(np.concatenate([near, far]), np.concatenate([pull @ model["near"].T, pull @ model["far"].T]))
    _learn(model, gained, "seen", *behind)
    _learn(model, gained, "near", slice(None), seen_near.T @ pull)
    _learn(model, gained, "far", slice(None), seen_far.T @ pull)


def train(encoded: DataFrame, unigram: np.ndarray, rest: np.ndarray) -> dict[str, np.ndarray]:
    """The model after every task has learnt from its texts, averaged by number of tokens.

    All tasks begin with the same model.  Their results are summed in Spark, so
    the driver sees a few rows however many tasks there are.
    """
    start = initial(unigram)
    names = list(start)

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, rng, n = {k: v.copy() for k, v in start.items()}, np.random.default_rng(11), 0
        gained = {k: np.zeros_like(v) for k, v in model.items()}
        for batch in batches:
            if len(batch):
                at = _positions(batch["pieces"])
                for chosen in np.array_split(rng.permutation(at.shape[1]), max(1, at.shape[1] // BATCH)):
                    learn_from(model, gained, unigram, rest, at[:, chosen], rng)
                n += at.shape[1]
        if n:
            flat = np.concatenate([model[k].ravel() for k in names])
            yield pd.DataFrame({"n": [n], "weights": [(flat * np.float32(n)).tobytes()]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, total = 0, 0.0
        for batch in batches:
            for m, weights in batch.itertuples(index=False):
                n, total = n + m, total + np.frombuffer(weights, np.float32)
        if n:
            yield pd.DataFrame({"n": [n], "weights": [total.tobytes()]})

    # As bytes, since a list of numbers takes the driver many times the memory.
    kind = "n long, weights binary"
    parts = encoded.select("pieces").mapInPandas(learn, kind).repartition(8).mapInPandas(add, kind).toPandas()
    if not len(parts):
        return start
    flat, model = np.sum([np.frombuffer(w, np.float32) for w in parts["weights"]], axis=0, dtype=np.float64) / parts["n"].sum(), {}
    for k in names:
        model[k], flat = flat[: start[k].size].reshape(start[k].shape).astype(np.float32), flat[start[k].size :]
    return model


def _unit_norms(model: dict[str, np.ndarray], near: np.ndarray, far: np.ndarray) -> np.ndarray:
    """Logarithm of the sum that makes the next unit's probabilities after each pair of pieces add up to one.

    The exponential of a score is a factor of the near piece times one of the far
    piece, so both are worked out once for every piece and not for every pair.
    """
    out, vectors = np.empty(len(near), np.float32), model["next"][:UNITS].T
    for i in range(0, len(near), PAIRS):
        (some, a), (others, b) = (np.unique(x[i : i + PAIRS], return_inverse=True) for x in (near, far))
        before = np.exp(model["seen"][some] @ model["near"] @ vectors + model["bias"][:UNITS])
        behind = np.exp(model["seen"][others] @ model["far"] @ vectors)
        for j in range(0, len(a), BATCH):
            out[i + j : i + j + BATCH] = np.einsum("ij,ij->i", before[a[j : j + BATCH]], behind[b[j : j + BATCH]])
    return np.log(out)


def _log_share(model: dict[str, np.ndarray], among: slice, context: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Natural log-probability of each target among some rows of the model."""
    out, vectors, bias = np.empty(len(target)), model["next"][among].T, model["bias"][among]
    for i in range(0, len(target), BATCH):
        scores = context[i : i + BATCH] @ vectors + bias
        true = scores[np.arange(len(scores)), target[i : i + BATCH] - among.start]
        out[i : i + BATCH] = true - np.log(np.exp(scores, out=scores).sum(1))
    return out


def log_probabilities(model: dict[str, np.ndarray], rest: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Natural log-probability of each piece after two others: that of its unit, and within the unit its own."""
    near, far, piece = at
    pairs, pair = np.unique(near * len(model["bias"]) + far, return_inverse=True)
    near, far = np.divmod(pairs, len(model["bias"]))
    context = (model["seen"][near] @ model["near"] + model["seen"][far] @ model["far"])[pair]
    unit = unit_of(piece, rest)
    out = np.einsum("ij,ij->i", context, model["next"][unit]) + model["bias"][unit] - _unit_norms(model, near, far)[pair]
    out = out.astype(np.float64)
    order = np.argsort(unit, kind="stable")
    edges = np.searchsorted(unit[order], np.arange(WORD_UNITS, UNITS + 1))
    for begin, end, lo, hi in zip(edges, edges[1:], rest, [*rest[1:], len(model["bias"])]):
        if end > begin and hi > lo + 1:
            chosen = order[begin:end]
            out[chosen] += _log_share(model, slice(lo, hi), context[chosen], piece[chosen])
    return out


def score_texts(documents: DataFrame, held_out) -> DataFrame:
    """Base-10 log-probabilities of every text under word frequencies and under the neural model.

    ``held_out`` is a condition; rows that meet it are scored but teach nothing.
    Null and empty texts consist of the end token.  The model gives the
    probability of the next unit after two words, then that of the word within
    its unit.  The number of words with vectors of their own grows with the
    square root of the training tokens; the rare words of a unit have one in
    common and share its probability by add-one counts, so all words and one
    unknown word per unit sum to one.  Without training rows every text scores
    by equal shares.
    """
    documents = documents.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = staged(
        documents.where("not held_out").select("text").mapInPandas(_counted, "token long, unit int, n long")
        .groupBy("token", "unit").agg(F.sum("n").alias("n")), "word-counts",
    )
    words = vocabulary(counts)
    shared = documents.sparkSession.sparkContext.broadcast(vars(words))

    @F.pandas_udf("n_tokens long, n_known long, own_log double, shared_log double, pieces array<int>, rare array<long>")
    def encode(texts: pd.Series) -> pd.DataFrame:
        known, rows = Vocabulary(**shared.value), []
        logs = np.log10(known.count + 1.0)
        for text in texts:
            tokens, units = tokens_of(text)
            at, found = known.find(tokens)
            pieces = known.rest[units - WORD_UNITS]
            pieces[found] = known.piece[at[found]]
            log = np.zeros(len(tokens))
            log[found] = logs[at[found]]
            own = ~np.isin(pieces, known.rest)
            rows.append((len(tokens), found.sum(), log[own].sum(), log[~own].sum(), pieces.astype(np.int32),
                         tokens[~found].view(np.int64)))
        return pd.DataFrame(rows, columns=["n_tokens", "n_known", "own_log", "shared_log", "pieces", "rare"])

    encoded = staged(
        documents.select("doc_id", "held_out", F.monotonically_increasing_id().alias("row"), encode("text").alias("e"))
        .select("doc_id", "held_out", "row", "e.*"), "encoded-texts",
    )
    rare = encoded.select("row", F.explode("rare").alias("token")).groupBy("row", "token").agg(F.count("*").alias("times"))
    rare = rare.join(counts, "token").groupBy("row").agg(
        F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1.0)).alias("more_log")
    )

    model = train(encoded.where("not held_out"), shares(words.piece_total), words.rest)
    size = np.zeros(len(words.piece_total))
    size[words.rest] = np.log(words.piece_total[words.rest] + words.rest_distinct + 1.0)
    tables = documents.sparkSession.sparkContext.broadcast((model, words.rest, size))

    @F.pandas_udf("double")
    def piece_score(texts: pd.Series) -> pd.Series:
        model, rest, size = tables.value
        at = _positions(texts)
        logs = log_probabilities(model, rest, at) - size[at[2]]
        begin = np.cumsum([0, *map(len, texts)])[:-1]
        return pd.Series(np.add.reduceat(logs, begin) / np.log(10))

    scored = encoded.withColumn("pieces", piece_score("pieces")).drop("rare").join(rare, "row", "left")
    more = F.coalesce("more_log", F.lit(0.0)) + F.col("shared_log")
    base = F.lit(float(np.log10(words.total + words.distinct + 1)))
    return scored.select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(words.total).cast("long").alias("train_tokens"),
        (F.col("own_log") + more - F.col("n_tokens") * base).alias("base_score"), (F.col("pieces") + more).alias("score"),
    )


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents; a seventh of them, by hash of the id, is held out."""
    return score_texts(read(spark, folder, "documents"), F.expr("crc32(cast(doc_id as string)) % 7 = 2"))
