"""Training-corpus pipeline: identified, deduplicated, mixed and encoded documents.

Each stage takes the rows that the one before kept and returns the documents'
columns; the last returns piece ids.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from riskfold.llm import exact_dedup, language_id, mixing, sentence_pieces, shingle_join
from riskfold.llm.documents import read_documents, saved


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return language_id.keep_identified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return shingle_join.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated to their source's weight, shuffled."""
    return mixing.mix_sources(docs).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document, with the text read back from them."""
    return sentence_pieces.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.MODEL))


STAGES = [
    ("language ID", keep_identified),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mixing", mix_sources),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written and read again by the next."""
    return reduce(
        lambda docs, stage: saved(stage[1](spark, docs, sf_dir), "corpus_pipeline"), STAGES, read_documents(spark, sf_dir)
    )
