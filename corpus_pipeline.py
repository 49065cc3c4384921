"""From raw documents to a tokenized training mix.

Each stage takes ``(spark, docs, table_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewlog.llm import byte_bpe, line_dedup, mixture, near_duplicates, quality_rules
from skewlog.llm.jobs import read_rank_file
from skewlog.llm.text import words
from skewlog.session import materialize
from skewlog.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    return quality_rules.filter_documents(docs)


def cut_copied_passages(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Cut passages that earlier documents hold; what is left of a document must still have enough words."""
    cleaned = line_dedup.remove_copied_blocks(docs)
    left = F.col("removed_blocks").isNull() | (F.size(words("text")) >= quality_rules.MIN_WORDS)
    n_chars = F.when(F.col("removed_blocks").isNull(), F.col("n_chars")).otherwise(F.length("text"))
    return cleaned.where(left).withColumn("n_chars", n_chars.cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: up to twice, or not at all."""
    return mixture.take_mixture(docs)


def encode(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Token ids of each document; decoding them gives the text back."""
    return byte_bpe.encode_documents(docs, read_rank_file())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", cut_copied_passages),
    ("near-duplicates", keep_one_of_each_group),
    ("source mixing", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    docs = read_table(spark, table_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, table_dir), name.replace(" ", "_"))
    return docs
