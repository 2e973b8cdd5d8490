"""The corpus operators applied to the tables of a folder, with production parameters.

Every function takes the session and the folder and returns a DataFrame over the whole table.
Vocabulary files lie in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialmart.llm import audit, copies, disclosure, language, lines, neighbours, packing, quality, sentencepiece, simhash, spans, toxicity
from trialmart.llm.bpe import WordTokenizer
from trialmart.sources.tables import read_table

PIECES_FILE = "piece_bpe_32k.model"
WORDS_FILE = "word_bpe_49k.json"


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SentencePiece ids, and whether they decode to its text."""
    model = sentencepiece.PieceModel.from_file(vocabulary(PIECES_FILE))
    return sentencepiece.encode_documents(read_table(spark, folder, "documents"), model)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from the marked ones outside the held-out third."""
    docs = read_table(spark, folder, "documents")
    return language.identify(docs, language.fit_languages(docs))


def judge_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text counts, and whether the quality rules keep it; a document's source is its host."""
    return lines.judge(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest others of every twentieth vector."""
    return neighbours.search(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without passages that an earlier document has."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return spans.without_repeats(docs, keep_empty=True)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), WordTokenizer.from_file(vocabulary(WORDS_FILE)))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of good quality."""
    docs = read_table(spark, folder, "documents")
    return quality.score_quality(docs, quality.fit_quality(docs, read_table(spark, folder, "labels")))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's personal data by kind, and the terms that give it away."""
    found = disclosure.personal_spans(read_table(spark, folder, "documents"))
    counts = [disclosure.count_kind(kind).alias(f"n_{kind}") for kind in disclosure.KINDS]
    everything = disclosure.all_spans()
    base = F.filter(everything, lambda s: s["order"] < len(disclosure.KINDS))
    return found.select("doc_id", *counts, F.sha2(disclosure.spans_text(base), 256).alias("base_sha256"), disclosure.spans_text(everything).alias("spans"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest doc_id among its near copies."""
    return (simhash.near_duplicates(read_table(spark, folder, "documents"))
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being toxic."""
    docs = read_table(spark, folder, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, read_table(spark, folder, "labels")))


def group_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's first copy, and how many documents have its text."""
    return copies.copies(read_table(spark, folder, "documents"))


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes in every order, by language."""
    return audit.interaction_report(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
