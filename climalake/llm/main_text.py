"""Main text of web pages, found by a conditional random field over leaf blocks."""

import math
import random
import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climalake.llm.labelled_pages import labelled_pages
from climalake.llm.tables import read

UNSEEN = frozenset("script style template noscript head title svg annotation iframe object".split())
# What can stand in a page's head; anything else ends it, as its end tag may be left out.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
EMPTY = frozenset("area base basefont bgsound br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong"
    " sub sup time tt u var wbr"
    " math mfrac mi mn mo mover mrow mspace msqrt mstyle msub msubsup msup mtext munder semantics".split()
)
# None of these stands in a drawing, so each ends one that was left open.
AFTER_SVG = frozenset(
    "article aside blockquote body dd div dl dt footer h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section table ul".split()
)
# An element of the first group ends an open one of the second, unless one of the third lies between.
ENDS = {
    "li": ("li", "ul ol"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "option": ("option", "select"),
    "tr": ("tr td th", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table"),
}
EPOCHS, RATE = 8, 0.1


class Blocks(HTMLParser):
    """Splits a page into leaf blocks: runs of text with no block element's edge between.

    ``found`` has the text, features and label of each block.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, list[str], bool]] = []
        self.stack: list[tuple[str, list[str], bool]] = []
        self.tags: Counter[str] = Counter()
        self.near: Counter[str] = Counter()
        self.text: list[str] = []
        self.linked = 0
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            size = len(text)
            features = [
                *self.near, "short" if size < 25 else "long", f"links {min(3, 4 * self.linked // size)}",
                "stops" if text[-1] in ".!?" else "runs on", "in " + next((t for t, _, _ in reversed(self.stack) if t not in INLINE), ""),
            ]
            self.found.append((text, features, bool(self.stack) and self.stack[-1][2]))
        self.text, self.linked = [], 0

    def pop(self) -> str:
        tag, features, _ = self.stack.pop()
        self.tags[tag] -= 1
        self.near.subtract(features)
        for f in features:
            if not self.near[f]:
                del self.near[f]
        return tag

    def end_open(self, tags: str, within: str) -> None:
        for tag, _, _ in reversed(self.stack):
            if tag in within.split():
                return
            if tag in tags.split():
                while self.pop() != tag:
                    pass
                return

    def end_head(self) -> None:
        if self.stack and self.stack[-1][0] == "head":
            self.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag in AFTER_SVG and self.tags["svg"] > 0:
            self.end_open("svg", "")
        if tag in INLINE:
            if tag == "br":
                self.text.append(" ")
        else:
            self.end_block()
            if self.tags["p"] > 0:
                self.end_open("p", "table")
            if tag in ENDS:
                self.end_open(*ENDS[tag])
        if tag in EMPTY:
            return
        given = dict(attrs)
        names = re.findall("[a-z]+", " ".join(given.get(k) or "" for k in ("class", "id", "role")).lower())
        features = [f"tag {tag}", *(f"name {n}" for n in names)]
        main = (given["data-main"] or "") != "no" if "data-main" in given else bool(self.stack) and self.stack[-1][2]
        self.stack.append((tag, features, main))
        self.tags[tag] += 1
        self.near.update(features)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """``<![...]>`` of any form is a comment, as in browsers; the parser's own method fails on unknown ones."""
        return self.parse_bogus_comment(i)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if self.tags[tag] > 0:
            while self.pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not any(self.tags[t] > 0 for t in UNSEEN):
            self.text.append(data)
            if self.tags["a"] > 0:
                self.linked += len(data.strip())


def _log_sum(a: float, b: float) -> float:
    top = max(a, b)
    return top + math.log(math.exp(a - top) + math.exp(b - top))


class MainTextField:
    """A linear chain of two labels, other and main.

    ``weight`` has how much each feature speaks for main, ``stay`` how much
    neighbours tend to have one label.
    """

    def __init__(self, pages: Iterable[str]):
        self.weight: dict[str, float] = {}
        self.stay = 0.0
        chains = [[(f, main) for _, f, main in Blocks(html).found] for html in pages]
        order = random.Random(1)
        for epoch in range(EPOCHS):
            order.shuffle(chains)
            for chain in filter(None, chains):
                self.learn(chain, RATE / (1 + epoch / 3))

    def scores(self, blocks: list[list[str]]) -> list[float]:
        return [sum(self.weight.get(f, 0.0) for f in features) for features in blocks]

    def learn(self, chain: list[tuple[list[str], bool]], rate: float) -> None:
        """A gradient step on the log-likelihood of one page's labels, by forward and backward sums."""
        emit, n, stay = self.scores([f for f, _ in chain]), len(chain), self.stay
        ahead, behind = [(0.0, emit[0])], [(0.0, 0.0)]
        for e in emit[1:]:
            a, b = ahead[-1]
            ahead.append((_log_sum(a + stay, b), _log_sum(a, b + stay) + e))
        for e in reversed(emit[1:]):
            a, b = behind[-1]
            behind.append((_log_sum(a + stay, b + e), _log_sum(a, b + e + stay)))
        behind.reverse()
        whole, same = _log_sum(*ahead[-1]), 0.0
        for i, (features, main) in enumerate(chain):
            error = main - math.exp(ahead[i][1] + behind[i][1] - whole)
            for f in features:
                self.weight[f] = self.weight.get(f, 0.0) * (1 - 1e-4 * rate) + rate * error
            if i:
                both = math.exp(ahead[i - 1][0] + stay + behind[i][0] - whole)
                both += math.exp(ahead[i - 1][1] + stay + emit[i] + behind[i][1] - whole)
                same += (main == chain[i - 1][1]) - both
        self.stay += rate * same / n

    def decode(self, blocks: list[list[str]]) -> list[bool]:
        """The likeliest labels, by Viterbi."""
        other, main, back = 0.0, 0.0, []
        for e in self.scores(blocks):
            from_main = main > other + self.stay, main + self.stay >= other
            other, main = (
                max(other + self.stay, main), max(main + self.stay, other) + e
            )
            back.append(from_main)
        label, labels = main > other, []
        for from_main in reversed(back):
            labels.append(label)
            label = from_main[label]
        return labels[::-1]

    def extract(self, html: str | None) -> str:
        blocks = Blocks(html or "").found
        labels = self.decode([f for _, f, _ in blocks])
        return "\n".join(text for (text, _, _), main in zip(blocks, labels) if main)


def extract_main_text(pages: DataFrame, marked: Iterable[str] | None = None) -> DataFrame:
    """The article of every page as ``text``, one line per block, and its length.

    ``marked`` are pages whose article elements have the attribute ``data-main``,
    to learn from instead of the package's own.  White space within a block
    becomes one space.  Null, empty and textless pages give an empty string.
    """
    field = MainTextField(labelled_pages() if marked is None else marked)

    @F.pandas_udf("string")
    def main_text(html: pd.Series) -> pd.Series:
        return html.map(field.extract, na_action=None)

    return pages.select("page_id", "url", main_text("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages."""
    return extract_main_text(read(spark, folder, "pages"))
