"""Whitening against numpy and exact integers; token counts against the tokenizer library. All rows are made up for the tests."""

import math
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from climalake.llm.token_counts import VOCABULARY, count_tokens
from climalake.llm.whitening import products, whiten

VECTORS = "vec_id long, embedding array<float>, component string, n string"


def test_products_are_exact():
    rng = np.random.default_rng(1)
    for top in (2, 100, 2**40):
        rows = rng.integers(0, top, (130, 5))
        exact = rows.astype(object)
        assert (products(rows, np.full(5, int(top - 1).bit_length())) == exact.T @ exact).all()


@pytest.mark.parametrize("scale", [1.0, 1e9])
def test_whitening(spark, scale):
    rng = np.random.default_rng(2)
    values = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * scale).astype(np.float32)
    rows = [(i, v.tolist(), "own", None) for i, v in enumerate(values)] + [(5, values[5].tolist(), None, None)]
    odd = [None, [], [None] * 6, [math.nan] * 6, [math.inf] * 6, [1.0] * 4]
    frame = spark.createDataFrame(rows + [(1000 + i, v, None, None) for i, v in enumerate(odd)], VECTORS).repartition(5)
    got = whiten(frame, components=4).toPandas()
    assert len(got) == 4 * len(rows) and set(got["n"]) == {len(rows)}

    steps = np.array([[math.floor(64 * float(c)) for c in v] for _, v, _, _ in rows], object)
    apart = len(rows) * steps - steps.sum(0)
    exact = {i: int((a**2).sum()) for (i, *_), a in zip(rows, apart)}
    assert {i: int(d) for i, d in zip(got["vec_id"], got["deviation"])} == exact

    variance = (apart.T @ apart / len(rows) ** 3).astype(float)
    size = np.linalg.eigvalsh(variance)[::-1]
    np.testing.assert_allclose(got.groupby("component")["explained"].first(), size[:4] / size.sum(), rtol=1e-9)
    points = got[got["vec_id"] != 5].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    points = np.vstack([points, *[got[got["vec_id"] == 5].sort_values("component")["whitened"].to_numpy()[::2]] * 2])
    np.testing.assert_allclose(points.T @ points / len(rows), np.eye(4), atol=1e-8)
    np.testing.assert_allclose(points.mean(0), 0, atol=1e-8)
    assert got["identity_error"].max() < 1e-8


def test_vectors_without_variance_and_empty_table(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0], None, None), (2, [1.0, 3.0], None, None)], VECTORS)
    got = {(r.vec_id, r.component): (r.whitened, r.explained) for r in whiten(frame).collect()}
    assert got[1, 2] == got[2, 2] == (None, 0.0)
    assert abs(got[1, 1][0]) == pytest.approx(1) and got[1, 1][0] == -got[2, 1][0] and got[1, 1][1] == 1
    assert {r.whitened for r in whiten(frame.where("vec_id = 1")).collect()} == {None}
    assert whiten(frame.where("vec_id = 3")).collect() == []


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    library = Tokenizer.from_file(path)
    rng = random.Random(3)
    bits = ["<|endoftext|>", "é", "e", "́", "İ", "ẞ", "ς", "'s", "DON'T", "½", "\x1c", "\x85", " ", "​", " ", "\n", "中文", "🙂", "The", "reading", "2024", "_-", "...", "\x00", "가", "ﬁ"]
    texts = ["".join(rng.choices(bits, k=rng.randint(1, 12))) for _ in range(600)]
    texts += [None, "", " \n", "word " * 500_000, "x" * 300_000, "the end", "the end"]
    rows = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(rows, path).collect()}
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert got[i] == (len((text or "").encode()), n, n > 2048)
    assert count_tokens(rows.where("false"), path).collect() == []
