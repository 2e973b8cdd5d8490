"""From raw documents to packed training sequences, in stages that are each written before the next.

Low-quality documents go first, then near copies, then passages that repeat across documents, then
personal data; what is left is tokenised and packed. Every stage but the last returns the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialmart.llm import disclosure, packing, quality, simhash, spans
from trialmart.llm.bpe import WordTokenizer
from trialmart.llm.queries import WORDS_FILE, vocabulary
from trialmart.session import new_run_dir
from trialmart.sources.tables import read_table


def _recounted(docs: DataFrame) -> DataFrame:
    """Documents whose text has changed, with their length in characters brought up to date."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts; it learns from the labelled source documents."""
    model = quality.fit_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return quality.keep_good(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_first_of_groups(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages that an earlier document has out of the texts; documents left empty by that go."""
    return _recounted(spans.without_repeats(docs))


def generalise_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and terms that give it away by their kind."""
    return _recounted(disclosure.sanitise(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokenised documents in sequences of 2048 tokens."""
    return packing.pack(docs, WordTokenizer.from_file(vocabulary(WORDS_FILE)))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("personal data", generalise_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the places of the packed pieces."""
    docs, root = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
