"""The corpus operators applied to whole stored tables: each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import decontaminate, language, main_text, pieces, quality_classifier, quality_rules, secrets, simhash
from salesmart.llm import token_counts, warc, word_pairs


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A document's fold, from its id alone; documents without an id are in none."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(-1))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document and of the runs of words in it, learned from two thirds of the labelled ones."""
    docs, held_out = _table(spark, folder, "documents"), _fold(3) == 1
    found = language.identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "runs")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and other credentials in every document."""
    return secrets.find_secrets(_table(spark, folder, "documents"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back as a capture history.

    Pages carry no capture time, so their ids stand for seconds; large ones start again after 136 years.
    """
    return warc.archive_pages(_table(spark, folder, "pages"), captured_at=F.timestamp_seconds(F.pmod("page_id", F.lit(2 ** 32))))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules measure in every document, and whether they keep it."""
    return quality_rules.quality_report(_table(spark, folder, "documents"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones."""
    held_out = _fold(5) == 0
    found = quality_classifier.score_quality(_table(spark, folder, "documents"),
                                             _table(spark, folder, "labels").where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(_table(spark, folder, "pages"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and the groups of near copies among them."""
    return simhash.group_near_copies(_table(spark, folder, "documents"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as piece ids, and whether these give the text back."""
    found = pieces.encode_pieces(_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"), check=True)
    return found.select("doc_id", "n_pieces", "round_trip", "pieces")


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of benchmark items in every document."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids under a word-based tokenizer, and of the text that they decode to."""
    found = word_pairs.encode_words(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
