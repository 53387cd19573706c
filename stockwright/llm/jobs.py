"""Corpus jobs over a folder of tables, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (disclosure, exact_copies, language_models, lexical_search, mixture, page_wrappers, phrase_fingerprints,
               piece_sampling, secret_scan, shingle_join, token_alignment, toxicity, vector_search)
from .tables import corpus_table

#: The web crawl among the sources; the others are curated.
DOMAINS = {"src0": "crawl"}
#: Target shares among siblings of the tree of domains, languages and sources.
TARGETS = {"crawl": 0.25, "curated": 0.75,
           "crawl/en": 0.6, "crawl/fr": 0.15, "crawl/de": 0.15, "crawl/es": 0.1,
           "curated/en": 0.55, "curated/fr": 0.16, "curated/de": 0.16, "curated/es": 0.13}


def _fold(folds: int) -> Column:
    """Fold of a row, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def predict_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four of five folds of the labelled rows."""
    held_out = _fold(5) == 0
    documents = corpus_table(spark, root, "documents").select("doc_id", "text", "lang")
    models = language_models.train(documents.where(~held_out))
    return language_models.score(documents.select("doc_id", "text"), models).select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"),
        F.col("confidence").alias("score"), "accepted", "cross_entropy")


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, with their spans."""
    return secret_scan.scan_secrets(corpus_table(spark, root, "documents").select("doc_id", "text")).drop("text")


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the toxic ones among two of three folds."""
    held_out = _fold(3) == 1
    documents = corpus_table(spark, root, "documents").select("doc_id", "text")
    labels = corpus_table(spark, root, "labels").select("doc_id", "toxic")
    model = toxicity.train(documents.where(~held_out), labels.where(~held_out))
    return toxicity.score(documents, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """The corpus mixed to the target shares, at its own size in words and at most two epochs of any source."""
    return mixture.mix(corpus_table(spark, root, "documents"), TARGETS, DOMAINS, "curated")


def link_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents whose four-word shingles are at least 85 % alike."""
    return shingle_join.similar_components(corpus_table(spark, root, "documents"), words=4, percent=85)


def sample_pieces(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Two distinct segmentations of every document into pieces; ``tokenizers`` defaults to TOKENIZER_DIR."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_sampling.sample_segmentations(
        corpus_table(spark, root, "documents").select("doc_id", "text"), model).drop("text")


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return page_wrappers.extract_main_text(corpus_table(spark, root, "pages").select("page_id", "url", "html"))


def search_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    vectors = corpus_table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return vector_search.nearest(vectors, F.col("id") % 100 == 0).withColumnRenamed("id", "vec_id")


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Phrase fingerprints of every document, its edited text and its successor."""
    return phrase_fingerprints.fingerprint_documents(corpus_table(spark, root, "documents"))


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, the words that reveal it, and the text without either."""
    found = disclosure.find_personal_data(corpus_table(spark, root, "documents"))
    counts = [disclosure.counted("base", kind).alias(f"n_{kind}") for kind in disclosure.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(disclosure.spelled("base"), 256).alias("base_sha256"),
                        disclosure.spelled("spans").alias("spans"), "sanitised")


def align_tokenizers(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document; ``tokenizers`` defaults to TOKENIZER_DIR."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokens(corpus_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                        os.path.join(folder, "piece_bpe_32k.model"))


def mark_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which of the documents with equal text stays."""
    return exact_copies.mark_copies(corpus_table(spark, root, "documents"))


def rank_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical_search.search(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))
