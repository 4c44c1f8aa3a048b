"""From raw documents to token ids for training a language model.

Every stage takes the documents that its predecessor kept and returns those it
keeps, with their columns; the last returns their token ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climalake.llm import byte_bpe, exact_dedup, mixing, quality_model, similarity_join
from climalake.llm.tables import read, staged


def reject_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return quality_model.drop_poor(docs, read(spark, sf_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text, white space aside."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares most of its five-word runs."""
    return similarity_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents of each source up to its target, some of them up to three times."""
    return mixing.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and how many there are."""
    encoded = byte_bpe.encode_documents(docs)
    return encoded.select("doc_id", F.size("encoded").cast("long").alias("n_tokens"), F.col("encoded").alias("ids"))


STAGES = [
    ("quality classifier", reject_poor_texts),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents, each stored before the next begins."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), "stage")
    return docs
