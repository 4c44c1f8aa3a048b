"""Token counts of texts without encoding them.

Most pieces that a tokenizer cuts a text into are whole entries of its
vocabulary.  Which entries encode alone as one token is tried out once; such a
piece then counts as one, and only the others are merged.
"""

import json
import os
import re
from collections.abc import Callable, Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from climalake.llm.tables import read

VOCABULARY = "word_bpe_49k.json"
MOST_TOKENS = 2048
# Texts are read in pieces of about this many bytes, cut at white space.
PIECE_BYTES = 2**20
# Words whose counts a worker remembers, and the longest of them in bytes.
MOST_WORDS, LONGEST_WORD = 500_000, 64
BLANK = re.compile(rb"[\t-\r ]")


def whole_tokens(tokenizer: Tokenizer, definition: dict) -> frozenset[str]:
    """Pieces (as the vocabulary spells them, without the word end) that encode as one token, each tried out."""
    suffix = definition["model"]["end_of_word_suffix"] or ""
    entries = [t.removesuffix(suffix) for t in definition["model"]["vocab"] if t.endswith(suffix)]
    return frozenset(t for t in entries if t and len(tokenizer.model.tokenize(t)) == 1)


class WordCounts(dict):
    """Number of tokens of each word (a run of bytes other than ASCII white space), worked out when first asked for."""

    def __init__(self, definition: str, whole: frozenset[str]):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = whole
        self.ascii_pieces = regex.compile(json.loads(definition)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall

    def pieces(self, text: str) -> list[str]:
        """The pieces of a word as the vocabulary spells them.

        Printable ASCII needs lower case and the split pattern alone; other text
        goes through the library's own steps.
        """
        if text.isascii() and text.isprintable():
            return self.ascii_pieces(text.lower())
        return [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))]

    def __missing__(self, word: bytes) -> int:
        text = word.decode("utf-8", "replace")
        if any(s in text for s in self.special):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        count = sum(1 if piece in self.whole else len(self.tokenizer.model.tokenize(piece)) for piece in self.pieces(text))
        if len(word) <= LONGEST_WORD:
            if len(self) >= MOST_WORDS:
                self.clear()
            self[word] = count
        return count


def text_pieces(text: bytes) -> Iterator[bytes]:
    """The text in pieces of bounded size; a longer word stays whole."""
    begin = 0
    while begin < len(text):
        blank = BLANK.search(text, begin + PIECE_BYTES)
        end = blank.start() if blank else len(text)
        yield text[begin:end]
        begin = end


def token_count(spark: SparkSession, path: str) -> Callable[[Column], Column]:
    """A function of a text column: how many tokens the tokenizer file at ``path`` gives.

    The file's split pattern must not match white space, and its normaliser must
    treat words apart from one another, as word-level BPE vocabularies do.  Its
    content travels with the job, so workers need no copy.
    """
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    shared = spark.sparkContext.broadcast((definition, whole_tokens(Tokenizer.from_str(definition), json.loads(definition))))
    loaded: list[WordCounts] = []

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        if not loaded:
            loaded.append(WordCounts(*shared.value))
        of = loaded[0].__getitem__
        return pd.Series([sum(sum(map(of, piece.split())) for piece in text_pieces(t)) for t in texts], dtype="int64")

    return lambda text: counted(F.coalesce(text, F.lit("")).cast("binary"))


def count_tokens(documents: DataFrame, path: str | None = None, most_tokens: int = MOST_TOKENS) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every document; a null text counts as empty.

    Start and end tokens aren't counted; the names of special tokens inside a
    text are, as one token each.  Repeated rows and ids keep a row each.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    n_tokens = token_count(documents.sparkSession, path)(F.col("text"))
    counted = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), n_tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > most_tokens)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it is too long for one context."""
    return count_tokens(read(spark, folder, "documents"))
