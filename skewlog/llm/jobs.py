"""Corpus jobs over a folder of tables: ``(spark, table_dir)`` to a result DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from skewlog.llm import (
    byte_bpe,
    licenses,
    line_dedup,
    mixture,
    near_duplicates,
    personal_data,
    quality_rules,
    secrets,
    token_alignment,
    toxicity,
    web_archive,
)
from skewlog.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# The two vocabularies whose tokens are aligned.
ALIGNED_FILES = ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")


def read_rank_file(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """A tokenizer's file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def mix_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    return mixture.mix_sources(read_table(spark, table_dir, "documents"))


def encode_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    return byte_bpe.digest_round_trip(read_table(spark, table_dir, "documents"), read_rank_file())


def scan_secrets(spark: SparkSession, table_dir: str) -> DataFrame:
    return secrets.report_secrets(read_table(spark, table_dir, "documents"))


def judge_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    return quality_rules.report_quality(read_table(spark, table_dir, "documents"))


def score_toxicity(spark: SparkSession, table_dir: str) -> DataFrame:
    return toxicity.score_toxicity(read_table(spark, table_dir, "documents"), read_table(spark, table_dir, "labels"))


def archive_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Archive all pages, look every URL up in the capture index and read its records back."""
    pages = read_table(spark, table_dir, "pages")
    folder = web_archive.write_archive(pages)
    return web_archive.read_captures(folder, web_archive.find_captures(folder, pages))


def remove_copied_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's text without passages copied from earlier ones, and where they came from."""
    cleaned = line_dedup.remove_copied_blocks(read_table(spark, table_dir, "documents"))
    return cleaned.select("doc_id", "text", "removed_blocks", "copied_from")


def group_near_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    return near_duplicates.group_near_duplicates(read_table(spark, table_dir, "documents"), shingle_words=2)


def scan_licenses(spark: SparkSession, table_dir: str) -> DataFrame:
    return licenses.scan_licenses(read_table(spark, table_dir, "documents"))


def align_document_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    rank_file, model = (read_rank_file(name=name) for name in ALIGNED_FILES)
    return token_alignment.report_alignment(read_table(spark, table_dir, "documents"), rank_file, model)


def find_personal_data(spark: SparkSession, table_dir: str) -> DataFrame:
    return personal_data.report_personal_data(read_table(spark, table_dir, "documents"))
