"""From raw documents to a tokenised training mixture.

Each stage reads what the one before has written, so a failed run resumes at a stage
and a lost executor costs only the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.llm import language_models, mixture, piece_sampling, secret_scan, shingle_join
from stockwright.llm.jobs import DOMAINS, TARGETS
from stockwright.llm.tables import corpus_table, kept


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters and those unlike every language of the corpus."""
    return language_models.identify_languages(docs).where("accepted").select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    groups = shingle_join.similar_components(docs, words=5, percent=80)
    repeats = kept(groups.where("component_id != doc_id").select("doc_id"))
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts and counts their characters anew."""
    return secret_scan.scan_secrets(docs, redact=True).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draws documents to the target shares of domains and languages; some come once per epoch."""
    return mixture.mix(docs, TARGETS, DOMAINS, "curated").select(*docs.columns)


def cut_into_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds sampled segmentations of each text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_sampling.sample_segmentations(docs, model)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_similar),
    ("secrets", mask_secrets),
    ("mixture", mix_sources),
    ("pieces", cut_into_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each one's result written before the next begins."""
    docs = corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = kept(stage(spark, docs, sf_dir))
    return docs
