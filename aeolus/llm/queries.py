"""The package's operators applied to the tables of one folder.

Every function takes the session and the folder that holds the tables
``documents``, ``labels``, ``embeddings`` and ``pages``, and uses its table
whole. Vocabulary files are looked up in ``tokenizer_dir``, by default the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolus.llm import (
    byte_bpe,
    class_ngrams,
    contextual_pii,
    language_profiles,
    length_buckets,
    quality_grades,
    shingle_join,
    url_models,
    vector_search,
)
from aeolus.sources.tables import read_table

#: Which sites, and parts of sites, the crawl takes and leaves.
SITE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def vocabulary_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """Training sequences of at most 4096 tokens, one row per piece of a document."""
    return length_buckets.packing_digest(read_table(spark, folder, "documents"),
                                         vocabulary_file("word_bpe_49k.json", tokenizer_dir))


def encoded_documents(spark: SparkSession, folder: str,
                      tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE ids of every document and the text they decode to, as digests."""
    return byte_bpe.bpe_digest(read_table(spark, folder, "documents"),
                               vocabulary_file("byte_bpe_50k.tiktoken", tokenizer_dir))


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected quality grade of every document, and whether it is good enough to keep."""
    return quality_grades.grade_documents(read_table(spark, folder, "documents"),
                                          read_table(spark, folder, "labels"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    return language_profiles.identify_languages(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return shingle_join.near_duplicate_groups(read_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal data in every document, by form and by context."""
    return contextual_pii.find_personal_data(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners of every fiftieth embedding among all others."""
    return vector_search.nearest_by_inner_product(read_table(spark, folder, "embeddings"),
                                                  F.col("vec_id") % 50 == 0)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under word frequencies and the class model."""
    return class_ngrams.score_texts(read_table(spark, folder, "documents"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by the site rules or by its likeness to URLs with a rule."""
    return url_models.judge_urls(read_table(spark, folder, "pages"), SITE_RULES)
