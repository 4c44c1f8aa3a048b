"""Models, web pages and archives on small tables made up for the tests."""

import base64
import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from climalake.llm import language_model, quality_model, warc
from climalake.llm.labelled_pages import labelled_pages
from climalake.llm.main_text import Blocks, MainTextField, extract_main_text


@pytest.fixture(scope="module")
def field():
    return MainTextField(labelled_pages())


def test_main_text_labels_of_unseen_pages(field):
    right = total = 0
    for html in labelled_pages(150, seed=77):
        blocks = Blocks(html).found
        labels = field.decode([features for _, features, _ in blocks])
        right += sum(label == main for label, (_, _, main) in zip(labels, blocks))
        total += len(blocks)
    assert right / total > 0.98


def test_viterbi_finds_the_likeliest_labels(field):
    rng = random.Random(3)
    for _ in range(30):
        chain = [[rng.choice(list(field.weight))] for _ in range(7)]
        scores = field.scores(chain)

        def total(labels):
            return sum(s for s, x in zip(scores, labels) if x) + field.stay * sum(a == b for a, b in zip(labels, labels[1:]))

        best = max(total([n >> i & 1 for i in range(7)]) for n in range(128))
        assert total(field.decode(chain)) == pytest.approx(best)


# An invented page with the usual surroundings of an article.
PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style><script>var t="</p>"</script></head><body>
<nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav><div class="cookie notice">We use cookies.</div>
<article><h1>Fish &amp; chips</h1><p>First   <b>bold</b>
line.<p>Second<br>line &lt;3.<div class="ad">Buy now</div></article>
<section class=comments><p>Nice article, thank you.</p></section><footer>&copy; Someone</footer></body></html>"""


def test_pages_give_their_article(spark):
    rows = [(1, "u", PAGE, "x"), (2, None, None, None), (3, "u", "", "x"), (4, "u", "<b>" * 5000, "x"), (1, "u", PAGE, "x")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = [tuple(r) for r in extract_main_text(frame).orderBy("page_id").collect()]
    text = "Fish & chips\nFirst bold line.\nSecond line <3."
    assert got == [(1, "u", text, len(text))] * 2 + [(2, None, "", 0), (3, "u", "", 0), (4, "u", "", 0)]
    assert extract_main_text(frame.limit(0)).count() == 0


def test_head_ends_without_its_end_tag(field):
    whole = field.extract(PAGE)
    assert whole.startswith("Fish & chips")
    assert field.extract(PAGE.replace("</head>", "")) == whole
    assert field.extract(PAGE.replace("</head><body>", "")) == whole
    assert [text for text, _, _ in Blocks("<head><title>T</title><noscript><p>off</p></noscript><meta>plain text").found] == ["plain text"]


def test_broken_markup_loses_no_text():
    # Markup made up for the test.
    text = "This is the first sentence of the article, and it is long enough. Here is another one."
    page = "<html><body><nav><ul><li><a href=x>Home</a></li></ul></nav><article>{}<p>%s</p></article></body></html>" % text

    def blocks(html):
        return [block[0] for block in Blocks(html).found]

    for broken in ("<![foo[x]]>", "<![>", "<![if !IE]>", "<!>", "<svg><path d=x>", "<svg><g><title>icon</title>", "<![CDATA[x]]>"):
        assert text in blocks(page.format(broken)), broken
    for cut in ("<![", "<!", "<![foo[", "<svg", "&#x", "<!--"):
        assert text in blocks(page.format("") + cut)
    formula = "where <math><mi>x</mi> <mo>+</mo> <mn>1</mn></math> holds"
    assert blocks(f"<p>{formula}</p>") == ["where x + 1 holds"]


def test_large_ids_keep_their_digits(spark, scratch):
    first = 2**60 + 1
    rows = [(first + i, "http://a.example/", html) for i, html in enumerate(["same", "other", "same", None])] + [(None, "http://a.example/", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.refers_to for r in warc.read_archives(warc.write_archives(pages, scratch), scratch).collect()}
    assert got == {first: None, first + 1: None, first + 2: first, first + 3: None}


def test_archives_round_trip(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 400)
    monkeypatch.setattr(warc, "BUNDLE_BYTES", 2_000)
    bodies = ["<p>é</p>", "same", "same", None, "", "x" * 5000, "a\r\n\r\nb", "same"]
    rows = [(i, f"http://a.example/{i}", b, "z") for i, b in enumerate(bodies)] + [(1, "http://a.example/1", "same", "z"), (20, None, "last", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    index = warc.write_archives(pages, scratch)
    got = Counter(tuple(r) for r in warc.read_archives(index, scratch).collect())
    want = Counter()
    for page_id, _, html, _ in rows:
        payload = (html or "").encode()
        first = min(i for i, _, h, _ in rows if (h or "") == (html or ""))
        kind = ("response", None) if first == page_id else ("revisit", first)
        want[(page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), *kind)] += 1
    assert got == want
    assert [r.page_id for r in warc.read_archives(index.where("page_id = 5"), scratch).collect()] == [5]
    assert warc.read_archives(warc.write_archives(pages.limit(0), scratch), scratch).count() == 0


def test_bundles_are_plain_zstandard(spark, scratch):
    import zstandard
    from pathlib import Path

    pages = spark.createDataFrame([(i, "http://a.example/", f"page {i}") for i in range(5)], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), scratch)
    data = b"".join(
        zstandard.ZstdDecompressor().stream_reader(p.read_bytes(), read_across_frames=True).read() for p in Path(scratch).glob("*.warc.zst")
    )
    assert data.count(b"WARC/1.1\r\n") == 5


def test_quality_is_learnt_from_whole_documents(spark):
    rng = random.Random(9)
    good = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(30, 300)))
    rows, labels = [], []
    for i in range(300):
        text = good()
        if i % 3 == 0:
            text += " " + " ".join(w + "$$$ ###" for w in good().split())
        rows.append((i, text, 0.5))
        labels.append((i, int(i % 3 > 0), 0))
    rows += [(1000, None, None), (1001, "", None), (None, "no id", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score double")
    marks = spark.createDataFrame(labels + [(5000, None, None)], "doc_id long, quality int, toxic int")
    scored = quality_model.score_quality(documents, marks, "doc_id % 2 = 0").collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    unseen = [(r.score >= 0.5) == (r.id % 3 > 0) for r in scored if r.id is not None and r.id < 300 and r.id % 2]
    assert np.mean(unseen) > 0.95
    assert {r.score for r in quality_model.score_quality(documents, marks.limit(0), "true").collect()} != set()
    assert quality_model.score_quality(documents.limit(0), marks, "true").count() == 0


def test_attention_gradients_match_differences():
    rng = np.random.default_rng(1)
    bags = [rng.normal(size=(n, quality_model.FEATURES)) for n in (1, 4, 2)]
    labels = np.array([0, 1, 1])
    model = quality_model.PassageAttention([], labels)
    model.mean, model.spread = np.zeros(quality_model.FEATURES), np.ones(quality_model.FEATURES)

    def loss():
        p = model.forward(bags)["p"]
        return -np.mean(np.where(labels == 1, np.log(p), np.log(1 - p)))

    for name, gradient in model.gradients(bags, labels).items():
        at = tuple(0 for _ in gradient.shape)
        before = model.w[name][at]
        model.w[name][at] = before + 1e-5
        up = loss()
        model.w[name][at] = before - 1e-5
        down = loss()
        model.w[name][at] = before
        assert gradient[at] == pytest.approx((up - down) / 2e-5, abs=1e-6)


def test_language_model_counts_and_scores(spark):
    rng = random.Random(12)
    pairs = ["red apple", "blue sky", "old house", "cold rain"]
    texts = [" ".join(rng.choice(pairs) for _ in range(rng.randint(1, 60))) for _ in range(400)]
    texts += [None, "", "Unknown wörds here", "red apple"]
    frame = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    got = {r.doc_id: r for r in language_model.score_texts(frame, F.expr("doc_id % 5 = 0 or doc_id >= 400")).collect()}
    tokens = {i: [*(t or "").lower().split(), None] for i, t in enumerate(texts)}
    counts = Counter(w for i, ws in tokens.items() if i % 5 and i < 400 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    for i, ws in tokens.items():
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in ws))
        assert r.score < 0
    held_out = [r for i, r in got.items() if i % 5 == 0 and i < 400]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    none = frame.limit(0)
    assert language_model.score_texts(none, F.lit(False)).count() == 0
    assert language_model.score_texts(frame, F.lit(True)).where("base_score = 0").count() == len(texts)


def test_model_probabilities_sum_to_one():
    rng = np.random.default_rng(2)
    units, ends = language_model.UNITS, language_model.ENDING_UNITS
    rest = units + 3 * np.arange(ends)
    model = language_model.initial(language_model.shares(np.ones(units + 3 * ends)))
    model["next"] = rng.normal(0, 1, model["next"].shape).astype(np.float32)
    words = np.concatenate([np.arange(language_model.WORD_UNITS), np.arange(units, units + 3 * ends)])
    for a, b in ((0, 0), (3, 600), (777, 12)):
        at = np.stack([np.full(len(words), a), np.full(len(words), b), words])
        assert np.exp(language_model.log_probabilities(model, rest, at)).sum() == pytest.approx(1, abs=1e-3)


def test_more_words_have_vectors_of_their_own_in_a_larger_corpus(spark):
    def words_with_vectors(times):
        counts = spark.range(3_000).selectExpr("id as token", "cast(384 + id % 128 as int) as unit", f"cast({times} * (3001 - id) + 1 as long) as n")
        known = language_model.vocabulary(counts)
        assert known.piece_total[language_model.UNITS :].sum() == known.piece_total[language_model.WORD_UNITS : language_model.UNITS].sum()
        return (~np.isin(known.piece, known.rest)).sum()

    assert language_model.UNITS < words_with_vectors(0.01) < words_with_vectors(0.04)
