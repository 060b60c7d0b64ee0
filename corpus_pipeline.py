"""Prepare a document corpus for language-model training.

``run(spark, base_dir)`` takes ``documents.parquet`` through all stages. Each stage is
written to the shared checkpoint folder and read again as the next one's input, so a lost
executor costs one stage's tasks, not the stages before.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from parcelscope.llm.bpe import encode_documents, read_vocabulary
from parcelscope.llm.decontaminate import without_leaks
from parcelscope.llm.language_id import fit_languages, in_known_languages
from parcelscope.llm.ngram_join import one_of_each_group
from parcelscope.llm.secret_scan import mask_secrets
from parcelscope.llm.texts import stored
from parcelscope.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the corpus has labels for. Those without a text
    or a letter go; repeated rows are judged alike."""
    return in_known_languages(docs, fit_languages(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of copies and near copies, that of the smallest doc_id. Rows
    without a doc_id stay."""
    return one_of_each_group(docs)


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item, word for word or paraphrased. Null texts stay."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked and ``n_chars`` as it then is. Null texts stay null."""
    return mask_secrets(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    return encode_documents(docs, read_vocabulary(spark, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"))


STAGES = [
    ("language identification", known_languages),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", unseen_benchmarks),
    ("secret masking", without_secrets),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
