"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before it wrote and returns documents with the same
columns; the last returns token ids.  Stages are written as Parquet under the session's shared folder,
so a later stage never repeats an earlier one, whatever executors are lost.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import bpe, minhash, mixing, pii, quality
from tillroll.llm.labelled import labelled_sample
from tillroll.llm.queries import VOCABULARY
from tillroll.session import run_dir
from tillroll.sources.tables import read_table

#: Documents that are less likely than this to be of good quality are rejected.
LEAST_QUALITY = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the compression classifier accepts, having learned from all labels."""
    labels = read_table(spark, sf_dir, "labels")
    originals = read_table(spark, sf_dir, "documents")
    model = quality.fit_quality(labelled_sample(originals, labels, "quality", quality.TRAINING_ROWS))
    return quality.accepted(docs, model, LEAST_QUALITY)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return minhash.deduplicated(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return pii.redacted(docs, pii.fit_spans(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text that they decode to."""
    definition = bpe.read_definition(spark, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return bpe.encoded(docs, definition)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
