"""Quality rules: per-text counts and lines that many documents of a host share."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climalake.llm.tables import read, staged

BLANK = r"[\\x20\\x09-\\x0D]+"
FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# A line is boilerplate of its host from this many different documents on.
SHARED_LINE_DOCUMENTS = 20
# A document is depleted when boilerplate takes this share of its characters.
DEPLETED_PERCENT = 70


def text_counts(documents: DataFrame) -> DataFrame:
    """``text`` replaced by its counts and by the hashes of its normalised lines.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``lines`` (hash and length of each different line that
    has a word) and ``copy_of``, a hash of the whole text without white space,
    which only copies share.  A null text counts as empty.
    """
    return (
        documents.withColumn("text", F.coalesce("text", F.lit("")))
        .withColumns({
            "w": F.expr(f"array_remove(split(text, '{BLANK}'), '')"),
            "l": F.expr(r"filter(split(text, '\n'), x -> x rlike '[^\\x20\\x09-\\x0D]')"),
            "word_chars": F.expr(f"cast(length(regexp_replace(text, '{BLANK}', '')) as long)"),
            "copy_of": F.expr(f"xxhash64(regexp_replace(text, '{BLANK}', ''))"),
            "n_symbols": F.expr("cast(length(regexp_replace(text, '[^#*$%&|<>]+', '')) as long)"),
        })
        .withColumns({
            "windows": F.expr(
                "if(size(w) < 3, array(), transform(sequence(0, size(w) - 3), i -> xxhash64(w[i], w[i + 1], w[i + 2])))"
            ),
            "n_words": F.expr("cast(size(w) as long)"),
            "n_dup_lines": F.expr("cast(size(l) - size(array_distinct(l)) as long)"),
            "lines": F.expr(
                f"array_distinct(transform(l, x -> struct(length(x) as length,"
                f" xxhash64(lower(regexp_replace(trim(x), '{BLANK}', ' '))) as hash)))"
            ),
        })
        .drop("text", "w", "l")
        .withColumn("ordered", F.expr(
            "if(size(array_distinct(windows)) = size(windows), array(),"
            " sort_array(transform(windows, (x, i) -> struct(x as hash, i as at))))"
        ))
        .withColumn("repeated", F.expr(
            "transform(filter(ordered, (x, i) -> coalesce(x.hash = get(ordered, i - 1).hash, false)"
            " or coalesce(x.hash = get(ordered, i + 1).hash, false)), x -> x.at)"
        ))
        .withColumn("n_repeat_words", F.expr(
            "cast(size(array_distinct(concat(repeated, transform(repeated, x -> x + 1), transform(repeated, x -> x + 2)))) as long)"
        ))
        .drop("windows", "ordered", "repeated")
    )


def judge_documents(documents: DataFrame, host: str = "source") -> DataFrame:
    """The counts of every document and whether it is worth keeping.

    A text fails with under 50 words or with over half of its words in repeated
    runs of three.  Beyond that, lines in 20 or more different documents of one
    host are boilerplate, and a document that loses 70 % of its characters with
    them is not kept.  Copies of a text count as one document, so a text is not
    lost for having copies.  Null hosts are one host; rows that repeat a
    ``doc_id`` are judged one by one.
    """
    counted = staged(
        text_counts(documents.select("doc_id", F.col(host).alias("host"), "text", F.monotonically_increasing_id().alias("row"))),
        "text-counts",
    )
    lines = counted.select("row", "copy_of", "host", F.inline("lines")).select(
        "row", "copy_of", "length", F.xxhash64(F.col("host").isNull(), "host", "hash").alias("line")
    )
    shared = (
        lines.select("line", "copy_of").distinct().groupBy("line").count()
        .where(F.col("count") >= SHARED_LINE_DOCUMENTS).select("line")
    )
    lost = lines.join(shared, "line").groupBy("row").agg(F.sum("length").alias("lost"))
    total = F.expr("aggregate(lines, 0L, (n, x) -> n + x.length)")
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    depleted = 100 * F.coalesce("lost", F.lit(0)) >= DEPLETED_PERCENT * total
    return counted.join(lost, "row", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~depleted).alias("kept"),
    )


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document, hosts being the sources."""
    return judge_documents(read(spark, folder, "documents"))
