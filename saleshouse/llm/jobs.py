"""Runnable corpus jobs: each takes a session and the folder of the source tables."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleshouse.llm import (
    boosted_trees, huffman, packing, pivot_search, pseudonyms, pu_toxicity, repeated_passages, rule_ledger, simhash, source_mixing, trie_bpe,
)
from saleshouse.llm.storage import shared_folder


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(folds: int, fold: int) -> F.Column:
    """Whether a document belongs to the fold that no label is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def byte_bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    return trie_bpe.round_trip_digests(read(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document from boosted trees; a quarter of the ids is held out."""
    docs = read(spark, base_dir, "documents")
    labels = read(spark, base_dir, "labels").where(~held_out(4, 2)).select("doc_id", F.col("quality").alias("label"))
    scores = boosted_trees.score(docs, boosted_trees.train(docs, labels))
    return scores.select("doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document from positive-unlabelled learning; a fifth of the ids is held out."""
    docs = read(spark, base_dir, "documents")
    labels = read(spark, base_dir, "labels").where(~held_out(5, 0)).select("doc_id", F.col("toxic").alias("label"))
    scores = pu_toxicity.score(docs, pu_toxicity.train(docs.where(~held_out(5, 0)), labels))
    return scores.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's rule measurements, failure bits and verdict."""
    rows = rule_ledger.verdicts(read(spark, base_dir, "documents"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")


def token_file_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the whole corpus as Huffman-coded token files and lists what reading them gives."""
    folder = shared_folder(spark, "token-corpus")
    huffman.write_corpus(read(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"), 2, folder)
    return huffman.read_corpus(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Packs all documents into sequences of 1,024 tokens and lists the pieces."""
    pieces = packing.pack_documents(read(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), 0)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the component of near duplicates it belongs to."""
    return simhash.near_duplicates(read(spark, base_dir, "documents"))


def top_inner_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches of every 50th vector among all others, by integer inner product."""
    return pivot_search.top_products(read(spark, base_dir, "embeddings"))


def passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document the words it keeps after passages of earlier documents are removed."""
    rows = repeated_passages.without_repeated_passages(read(spark, base_dir, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return rows.select(F.col("rest.doc_id").alias("doc_id"), "n_words", "n_removed", F.sha2(F.encode(words, "UTF-8"), 256).alias("kept_sha256"))


def pseudonym_key(spark: SparkSession) -> str:
    """The secret of all pseudonyms, from the session setting ``saleshouse.pseudonymKey``.

    Where it is unset, the session gets a random key, so its pseudonyms match among themselves but not those of others."""
    key = spark.conf.get("saleshouse.pseudonymKey", None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set("saleshouse.pseudonymKey", key)
    return key


def pseudonymised_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with format-preserving pseudonyms in place of personal data."""
    return pseudonyms.pseudonymised(read(spark, base_dir, "documents"), pseudonym_key(spark))


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often a mix of all sources by weight takes each document."""
    return source_mixing.mixture(read(spark, base_dir, "documents"))
