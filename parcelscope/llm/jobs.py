"""Corpus jobs over a folder of tables: each reads a whole table and runs one operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.llm.bpe import encode_documents, read_vocabulary
from parcelscope.llm.decontaminate import find_leaks
from parcelscope.llm.fill_middle import fill_in_middle, text_digests
from parcelscope.llm.html_extract import extract_main_text
from parcelscope.llm.language_id import fit_languages, identify_languages
from parcelscope.llm.language_model import score_texts
from parcelscope.llm.merkle import leaf_digest, merkle_manifest
from parcelscope.llm.ngram_join import ngram_jaccard_groups
from parcelscope.llm.quality import document_statistics, fit_quality, score_quality
from parcelscope.llm.secret_scan import KINDS, scan_secrets
from parcelscope.llm.texts import fold
from parcelscope.llm.toxicity import fit_toxicity, labelled_sample, score_toxicity
from parcelscope.sources.tables import read_table


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents in groups of at least 90 % common three-word shingles, with the links of each."""
    return ngram_jaccard_groups(read_table(spark, base_dir, "documents"), gram=3, percent=90)


def text_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of every text under models of four fifths of the texts."""
    documents = read_table(spark, base_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 1
    scores = score_texts(documents, documents.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def encoded_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts, and digests of the token ids and of the text decoded from them.

    The vocabulary is ``byte_bpe_50k.json`` in ``tokenizer_dir`` (default: the folder that
    the environment variable TOKENIZER_DIR names)."""
    vocabulary = read_vocabulary(spark, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return encode_documents(read_table(spark, base_dir, "documents"), vocabulary, digests=True)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of secrets by form, the digest of those of known forms, and all spans.

    Spans read ``kind:start:end``, joined by commas."""
    spans = scan_secrets(read_table(spark, base_dir, "documents"))
    text = lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
    known = F.filter("spans", lambda x: x["kind"] != "entropy")
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return spans.select("doc_id", *[count(kind) for kind in KINDS],
                        F.sha2(F.array_join(F.transform(known, text), ","), 256).alias("base_sha256"),
                        F.array_join(F.transform("spans", text), ",").alias("spans"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = fit_languages(documents.where(~held_out))
    found = identify_languages(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
                        F.col("lang_rejected").alias("rejected"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones."""
    described = document_statistics(read_table(spark, base_dir, "documents"))
    held_out = fold(F.col("doc_id"), 3) == 1
    labels = (read_table(spark, base_dir, "labels").where("quality is not null and doc_id is not null")
              .groupBy("doc_id").agg(F.max("quality").alias("quality")))
    model = fit_quality(described.where(~held_out).join(labels, "doc_id"))
    return score_quality(described, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page, with its length in code points."""
    return extract_main_text(read_table(spark, base_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that contain items of the benchmark, with the items."""
    return find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merkle manifest of all documents, one tree per language, and a check of tampered rows.

    About a seventh of the documents, chosen by id, are presented with one character too many
    in ``n_chars``; ``verified`` tells whether a document's proof still leads to the root."""
    leaf = lambda n_chars: leaf_digest(*[F.col(x) for x in ("doc_id", "source", "lang")], n_chars, F.col("text"))
    original, changed = leaf(F.col("n_chars")), leaf(F.col("n_chars") + 1)
    tampered = (F.crc32(F.col("doc_id").cast("string")) % 7 == 0) & F.col("n_chars").isNotNull()
    leaves = read_table(spark, base_dir, "documents").select(
        F.col("doc_id").alias("id"), F.col("lang").alias("tree"), original.alias("leaf"),
        F.when(tampered, changed).otherwise(original).alias("claimed"))
    siblings = F.transform("proof", lambda step: F.substring(step, 2, 64))
    return merkle_manifest(leaves).select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def fill_in_middle_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fill-in-the-middle form, with digests of the new and the restored text."""
    return text_digests(fill_in_middle(read_table(spark, base_dir, "documents")))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labelled ones."""
    documents = read_table(spark, base_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = fit_toxicity(labelled_sample(documents, read_table(spark, base_dir, "labels").where(~held_out)))
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
