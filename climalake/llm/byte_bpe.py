"""Byte-level BPE encoding and decoding, with long texts encoded in pieces."""

import base64
import hashlib
import os
from functools import partial

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climalake.llm.tables import read, staged

RANKS = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 1_024
# The tokenizer's pattern matching gives up on runs of white space of about a million characters.
LONG_BLANK = regex.compile(r"\p{White_Space}{100000,}+")
# Matches a whole text, so that it is encoded as one pre-token.
WHOLE = r"(?s:.+)"

_loaded: dict[tuple[str, str], tiktoken.Encoding] = {}


def encoding(path: str, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The tokenizer of a rank file, loaded once per worker."""
    if (path, pattern) not in _loaded:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _loaded[path, pattern] = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    return _loaded[path, pattern]


def token_ids(path: str, text: str) -> list[int]:
    """Token ids of a text, very long runs of white space encoded apart.

    Such a run is one pre-token, less its last character when text follows.
    """
    ids, done = [], 0
    for run in LONG_BLANK.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoding(path).encode_ordinary(text[done : run.start()])
        ids += encoding(path, WHOLE).encode_ordinary(text[run.start() : end])
        done = end
    return ids + encoding(path).encode_ordinary(text[done:])


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def _ids(path: str, texts: pd.Series) -> pd.Series:
    return pd.Series([np.array(token_ids(path, t or ""), np.int32) for t in texts])


def encoded(text: Column, ranks: str) -> Column:
    """Token ids of each text; null and empty texts have none."""
    return F.pandas_udf(partial(_ids, ranks), "array<int>", F.PandasUDFType.SCALAR)(text)


def _bytes(path: str, ids: pd.Series) -> pd.Series:
    decode = encoding(path).decode_bytes
    return pd.Series([decode([] if x is None else x.tolist()) for x in ids])


def decoded(ids: Column, ranks: str) -> Column:
    """The bytes that the ids stand for, one after the other."""
    return F.pandas_udf(partial(_bytes, ranks), "binary", F.PandasUDFType.SCALAR)(ids)


def token_starts(text: str) -> np.ndarray:
    """Where pre-tokens begin that follow a character other than white space.

    Only there can a text be cut: white space looks at what comes after it.
    """
    return np.array([m.start() for m in regex.finditer(PATTERN, text) if m.start() and not text[m.start() - 1].isspace()], np.int64)


@F.pandas_udf(T.StructType().add("head", T.ArrayType(T.LongType())).add("tail", T.ArrayType(T.LongType())))
def chunk_edges(chunks: pd.Series, offsets: pd.Series) -> pd.DataFrame:
    """Pre-token starts, as offsets in the whole text, where a chunk overlaps the one before and the one after."""
    head, tail = [], []
    for chunk, offset in zip(chunks, offsets):
        starts = token_starts(chunk)
        head.append(starts[starts < OVERLAP_CHARS] + offset)
        tail.append(starts[starts >= CHUNK_CHARS] + offset)
    return pd.DataFrame({"head": head, "tail": tail})


def long_texts_encoded(texts: DataFrame, ranks: str) -> DataFrame:
    """Token ids (``ids``) of each distinct long ``text``, known by its SHA-256 (``digest``).

    Overlapping chunks are pre-tokenised apart from one another.  A chunk may
    begin inside a pre-token, but from the first boundary that it shares with
    the chunk before, both agree; there the text is cut.  The pieces are encoded
    apart and their ids joined.  A text with an overlap that shares no boundary
    stays whole.
    """
    texts = staged(texts.select(F.sha2("text", 256).alias("digest"), "text").dropDuplicates(["digest"]), "long-texts")
    chunks = texts.select(
        "digest", F.length("text").alias("length"), "text",
        F.explode(F.expr(f"sequence(0, length(text) - 1, {CHUNK_CHARS})")).alias("offset"),
    ).select("digest", "length", "offset", F.expr(f"substring(text, offset + 1, {CHUNK_CHARS + OVERLAP_CHARS})").alias("chunk"))
    edges = chunks.repartition("digest", "offset").select(
        "digest", "length", "offset", chunk_edges("chunk", F.col("offset").cast("long")).alias("edge")
    )
    cuts = edges.groupBy("digest", "length").agg(
        F.sort_array(F.collect_list(F.struct("offset", "edge.head", "edge.tail"))).alias("c")
    ).selectExpr(
        "digest",
        "transform(sequence(2, size(c)), i -> array_min(array_intersect(c[i - 2].tail, c[i - 1].head))) as inner",
        "cast(length as long) as length",
    ).selectExpr(
        "digest",
        "if(exists(inner, x -> x is null), array(0L, length), concat(array(0L), inner, array(length))) as cut",
    )
    pieces = texts.join(cuts, "digest").select(
        "digest", "text", F.posexplode(F.expr("slice(cut, 1, size(cut) - 1)")).alias("no", "begin"), "cut"
    ).select("digest", "no", F.expr("substring(text, cast(begin as int) + 1, cast(cut[no + 1] - begin as int))").alias("piece"))
    return pieces.repartition("digest", "no").select("digest", "no", encoded(F.col("piece"), ranks).alias("ids")).groupBy(
        "digest"
    ).agg(F.expr("flatten(transform(sort_array(collect_list(struct(no, ids))), p -> p.ids))").alias("ids"))


def _summary(path: str, ids: pd.Series) -> pd.DataFrame:
    decode, rows = encoding(path).decode_bytes, []
    for x in ids:
        x = x.tolist()
        rows.append((len(x), hashlib.sha256(" ".join(map(str, x)).encode()).hexdigest(), hashlib.sha256(decode(x)).hexdigest()))
    return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])


def summarised(ids: Column, ranks: str) -> Column:
    """Number and SHA-256 of the ids as decimal text, and SHA-256 of the bytes they decode to."""
    kind = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return F.pandas_udf(partial(_summary, ranks), kind, F.PandasUDFType.SCALAR)(ids)


def encode_documents(documents: DataFrame, ranks: str | None = None, result=lambda ids, ranks: ids) -> DataFrame:
    """``doc_id`` and ``encoded`` of every document: its token ids, or what ``result`` makes of them.

    Null texts count as empty.  Texts over ``CHUNK_CHARS`` are encoded in pieces
    that spread over the cluster, equal ones once.
    """
    ranks = ranks or default_ranks()
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    long_ = F.length("text") > CHUNK_CHARS
    short = documents.where(~long_).select("doc_id", result(encoded(F.col("text"), ranks), ranks).alias("encoded"))
    pieced = long_texts_encoded(documents.where(long_).select("text"), ranks)
    pieced = pieced.select("digest", result(F.col("ids"), ranks).alias("encoded"))
    pieced = documents.where(long_).select("doc_id", F.sha2("text", 256).alias("digest")).join(pieced, "digest")
    return short.unionByName(pieced.drop("digest"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encoding check of every document: ids and the text they decode to, as digests."""
    return encode_documents(read(spark, folder, "documents"), result=summarised).select("doc_id", "encoded.*")
