"""Deduplication, mixing, encoding, rules and pseudonyms on small tables made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from climalake.llm import byte_bpe, exact_dedup, mixing, pseudonyms, quality_rules, similarity_join
from climalake.llm.words import count_words, word_hashes
from climalake.session import checkpoint_root

SCHEMA = "doc_id long, text string, source string, kept string, row int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    """Copies, near copies, nulls, blanks, ties, a very long text and columns that clash with results."""
    rng = random.Random(4)
    base = sentence(rng, 120)
    texts = [base, base.replace(" ", "\n"), base + " ", base.upper(), base + " one more", None, "", " \t\n", "two words", "two  words", "Two words"]
    texts += [sentence(rng, rng.randint(1, 90)) for _ in range(60)]
    texts += [base.replace(" ", f" x{i} ", 1) for i in range(12)]
    texts += [sentence(rng, 30_000), "é" * 70_000, "a\x1cb c", " nbsp x"]
    rows = [(i, t, [None, "b", "a", "b"][i % 4], "old", i) for i, t in enumerate(texts)]
    rows += [rows[0], (None, "no id", "a", None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def rows_of(frame):
    return [tuple(r) for r in frame.collect()]


def test_word_hashes_follow_the_word_definition():
    text = "A a\x0bb\x1cc   longer-than-eight LONGER-than-eight é É"
    words = [w.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) for w in WORD.findall(text)]
    hashes = word_hashes(text).tolist()
    assert len(hashes) == len(words) == count_words(text)
    assert [[a == b for a in words] for b in words] == [[a == b for a in hashes] for b in hashes]


def test_exact_copies(documents):
    rows = documents.collect()
    groups = {}
    for r in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", r.text or ""), []).append(r)
    got = exact_dedup.mark_copies(documents).select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("sha256"))).collect()
    assert len(got) == len(rows)
    by_id = {r[0]: r for r in got}
    for key, group in groups.items():
        best = min(group, key=lambda r: (-len(r.text or ""), r.doc_id or -1)).doc_id
        assert {by_id[r.doc_id][1:3] for r in group} == {(best, len(group))}
        assert by_id[group[0].doc_id][4] == hashlib.sha256(key.encode()).hexdigest()
    assert sum(r.kept for r in got) == len(groups)
    kept = exact_dedup.drop_copies(documents)
    assert kept.columns == documents.columns and kept.count() == len(groups)


def brute_groups(rows, width, percent):
    sets = {}
    for doc_id, text in rows:
        words = [w.lower() if w.isascii() else w for w in WORD.findall(text or "")]
        k = min(width, len(words))
        sets[doc_id] = {tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if k else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_near_duplicates_match_brute_force(documents, width, percent):
    some = documents.where("doc_id is not null")
    want = brute_groups(some.select("doc_id", "text").distinct().collect(), width, percent)
    got = rows_of(similarity_join.near_duplicates(some, width, percent))
    assert len(got) == some.count()
    assert {i: (n, c) for i, n, c in got} == want


def test_near_duplicates_in_a_chain_are_one_group(spark):
    words = sentence(random.Random(8), 300).split()
    chain = [" ".join(words[5 * i : 5 * i + 150]) for i in range(30)]
    got = rows_of(similarity_join.near_duplicates(spark.createDataFrame(list(enumerate(chain)), "doc_id long, text string")))
    assert {c for _, _, c in got} == {0}


def test_dropping_near_duplicates_keeps_rows_without_id(documents):
    kept = similarity_join.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert kept.where("doc_id is null").count() == 1


def test_one_row_of_a_group_stays_whatever_its_ids(spark):
    rng = random.Random(21)
    a, b, c = (sentence(rng, 200) for _ in range(3))
    rows = [(1, a), (1, a + " end"), (2, a), (None, b), (None, b + " end"), (3, c), (3, c), (None, ""), (None, " ")]
    kept = similarity_join.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, (r.text or "")[:9]) for r in kept) == sorted([(1, a[:9]), (0, b[:9]), (3, c[:9]), (0, ""), (0, " ")])


def test_sainte_lague_gives_seats_to_the_highest_quotients():
    rng = random.Random(2)
    for _ in range(200):
        votes = [rng.choice([0, rng.randint(1, 10_000)]) for _ in range(rng.randint(1, 9))]
        seats = rng.randint(0, 60)
        quotients = sorted(((-v / (2 * k + 1), i) for i, v in enumerate(votes) if v for k in range(seats)))[:seats]
        won = Counter(i for _, i in quotients)
        assert mixing.sainte_lague(votes, seats) == [won[i] for i in range(len(votes))]


def test_targets_respect_caps_and_share_the_rest():
    assert mixing.target_words([100, 10, 90], [5, 2, 1]) == pytest.approx([200 * 5 / 6 - 200 * 5 / 6 + 141.6666667, 30, 28.3333333])
    assert mixing.target_words([0, 0], [5, 2]) == [0, 0]
    assert mixing.target_words([], []) == []


def test_mix_comes_near_its_targets(documents):
    got = mixing.mix_sources(documents, ("doc_id", "text", "source"), shard_words=5_000, block_words=8).select("carried.*", "size", "target", "pieces").collect()
    assert len(got) == documents.count()
    taken, target = Counter(), {}
    for r in got:
        words = sum(p.end - p.begin for p in r.pieces)
        assert r["size"] == len(WORD.findall(r.text or "")) and words <= 3 * r["size"]
        taken[r.source] += words
        target[r.source] = r.target
    assert all(abs(taken[s] - t) <= 8 * 10 for s, t in target.items())


def test_mixed_documents_hold_the_taken_words(documents):
    some = documents.where("doc_id < 70")
    plan = mixing.mix_sources(some).select(F.expr("aggregate(pieces, 0L, (n, p) -> n + p.end - p.begin)")).collect()
    mixed = mixing.mixed_documents(some)
    assert mixed.columns == some.columns
    assert sum(len(WORD.findall(r.text)) for r in mixed.collect()) == sum(r[0] for r in plan)


def test_encoding_equals_the_tokenizer_and_round_trips(documents):
    ranks = byte_bpe.default_ranks()
    whole = byte_bpe.encoding(ranks)
    got = byte_bpe.encode_documents(documents).withColumn("bytes", byte_bpe.decoded(F.col("encoded"), ranks))
    text_of = {r.doc_id: r.text or "" for r in documents.collect()}
    rows = got.collect()
    assert len(rows) == documents.count()
    for r in rows:
        assert r.encoded == whole.encode_ordinary(text_of[r.doc_id])
        assert bytes(r.bytes) == text_of[r.doc_id].encode()


def test_very_long_blank_runs_are_encoded(spark):
    ranks = byte_bpe.default_ranks()
    whole = byte_bpe.encoding(ranks)
    for text in ("one" + " " * 300_000 + "two", "\n" * 150_000, " \n" * 90_000 + " x\t", "a" + "\u00a0" * 120_000 + "b" + " " * 100_000):
        assert byte_bpe.token_ids(ranks, text) == whole.encode_ordinary(text)
    text = "one" + " " * 2_000_000 + "two" + "\n" * 1_500_000
    frame = spark.createDataFrame([(1, text)], "doc_id long, text string")
    got = byte_bpe.encode_documents(frame).select(byte_bpe.decoded(F.col("encoded"), ranks).alias("bytes")).collect()
    assert bytes(got[0].bytes) == text.encode()


def test_text_counts(documents):
    got = {r.doc_id: r for r in quality_rules.judge_documents(documents).collect()}
    for r in documents.collect():
        text = r.text or ""
        words = WORD.findall(text)
        runs = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        assert tuple(got[r.doc_id])[1:6] == want
        assert got[r.doc_id].base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_lines_of_many_documents_cost_a_document_its_place(spark):
    rng = random.Random(6)
    footer = sentence(rng, 60)
    rows = [(i, f"{footer}\n{sentence(rng, 55 if i else 4)}", "shop") for i in range(25)]
    rows += [(100, f"{footer}\n{sentence(rng, 4)}", "other")]
    article = sentence(rng, 80)
    rows += [(200 + i, article, "press") for i in range(30)]
    kept = {r.doc_id: r.kept for r in quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not kept.pop(0) and all(kept.values())


def test_documents_that_share_several_long_lines_are_different_documents(spark):
    rng = random.Random(16)
    header, footer = sentence(rng, 60), sentence(rng, 45)
    rows = [(i, f"{header}\n{sentence(rng, 12)}\n{footer}", "shop") for i in range(25)]
    judged = quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert not any(r.base_failed or r.kept for r in judged)


# Invented personal data in the usual formats.
PERSONAL = {
    "jane.34@mail7.example.com": r"u[0-9a-f]{12}@example\.com",
    "4111 1111 1111 1111": r"\d{4} \d{4} \d{4} \d{4}",
    "203.0.113.9": r"\d+(\.\d+){3}",
    "2024-02-29": r"\d{4}-\d\d-\d\d",
    "+1 (017) 555-7713": r"\+1 \(\d{3}\) \d{3}-\d{4}",
    "123-45-6789": r"\d{3}-\d\d-\d{4}",
    "GB82WEST12345698765432": r"GB\d\dWEST\d{14}",
    "0123456789abcdef0123456789abcdef": r"[0-9a-f]{32}",
}


def luhn(digits):
    return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def test_pseudonyms_keep_formats_and_links(spark):
    plain = ["4111111111111112", "300.1.1.1", "2024-02-30", "version 1.2.", None, ""]
    texts = [f"see {v}, again {v}" for v in PERSONAL] + plain
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, found int").drop("found")
    got = pseudonyms.pseudonymise(frame, "key").orderBy("doc_id").collect()
    for (value, pattern), row in zip(PERSONAL.items(), got):
        first, second = re.fullmatch("see (.*), again (.*)", row.text).groups()
        assert first == second != value and re.fullmatch(pattern, first) and row.n_replaced == 2
    assert luhn(re.sub(r"\D", "", got[1].text)[:16])
    assert [r.text for r in got[len(PERSONAL) :]] == plain
    other = pseudonyms.pseudonymise(frame, "another key").orderBy("doc_id").collect()
    assert all(a.text != b.text for a, b in zip(got[: len(PERSONAL)], other))


def mod97(account):
    text = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97


def test_account_numbers_keep_spaces_and_end_at_their_length(spark):
    # Published example numbers, two of them with over 18 digits, and what follows them in the text.
    numbers = ["GB82WEST12345698765432", "BE68 5390 0754 7034", "PL61109010140000071219812874", "HU42 1177 3016 1111 1018 0000 0000"]
    texts = [(i, f"{n}{after}", "x") for i, (n, after) in enumerate((n, a) for n in numbers for a in ("", " ABC", " PAID 2 US", "."))]
    got = pseudonyms.pseudonymise(spark.createDataFrame(texts, "doc_id long, text string, found string"), "key").orderBy("doc_id").collect()
    for (i, text, _), row in zip(texts, got):
        number = numbers[i // 4]
        new, after = row.text[: len(number)], row.text[len(number) :]
        assert after == text[len(number) :] and row.found == "x" and row.n_replaced == 1
        assert mod97(new) == 1 and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", number)
        assert new == got[i // 4 * 4].text[: len(number)]
        assert new[-4:] != number[-4:]


def test_number_permutation_is_one_to_one(spark):
    values = spark.range(10_000).selectExpr(f"{pseudonyms.feistel('id', '100L', '100L', 'key', 'test')} as p")
    assert values.distinct().count() == 10_000 and values.where("p between 0 and 9999").count() == 10_000


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for operator in (
        exact_dedup.mark_copies, exact_dedup.drop_copies, similarity_join.near_duplicates, similarity_join.drop_near_duplicates,
        mixing.mix_sources, mixing.mixed_documents, byte_bpe.encode_documents, quality_rules.judge_documents,
    ):
        assert operator(none).count() == 0
    assert pseudonyms.pseudonymise(none, "key").count() == 0


def test_only_the_result_of_many_steps_stays_stored(spark, documents):
    before = set(os.listdir(checkpoint_root(spark)))
    groups = similarity_join.near_duplicates(documents)
    made = set(os.listdir(checkpoint_root(spark))) - before
    assert [name.split("-")[0] for name in made] == ["groups"]
    assert groups.count() == documents.count()


def test_longest_copy_stays_with_its_own_columns(spark):
    # Made-up rows: the same text with other white space, and columns named like the operator's own.
    rows = [(3, "a b", "x", 1), (2, "a  b", "y", 2), (1, "ab", "z", 3), (None, None, "n", 4), (9, " ", "m", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sha256 string, repeated int")
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {(2, "a  b", "y", 2), (9, " ", "m", 5)}


def test_a_very_long_address_is_replaced(spark):
    # An address made up for the test.
    frame = spark.createDataFrame([(1, "write to a@b" + ".c" * 200_000 + " today")], "doc_id long, text string")
    text, = (r.text for r in pseudonyms.pseudonymise(frame, "key").collect())
    assert len(text) < 100 and text.startswith("write to u") and text.endswith("@example.com today")
