"""From raw documents to encoded training text.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, data_dir)`` and
returns the documents it keeps, with the columns of ``docs``; the last returns
the encoded texts.  ``run`` stores what each stage returns and hands it on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from claimledger.llm.contamination import decontaminate
from claimledger.llm.disclosure import sanitise
from claimledger.llm.frames import stored
from claimledger.llm.near_duplicates import drop_near_duplicates
from claimledger.llm.quality import keep_good
from claimledger.llm.segmentation import model_bytes, sample_pieces


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or unlike others of their language and source."""
    return keep_good(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent or more of its runs of five words."""
    return drop_near_duplicates(docs, shingle_words=5)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontaminate(docs, spark.read.parquet(os.path.join(data_dir, "benchmark.parquet")))


def private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data, and words that reveal it, in the texts."""
    return sanitise(docs)


def encoding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sampled segmentations of each text."""
    return sample_pieces(docs, model_bytes()).drop("text", "n_chars")


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_dedup),
    ("benchmark decontamination", decontamination),
    ("personal data", private_data),
    ("piece encoding", encoding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``data_dir``."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, data_dir), f"stage-{number}")
    return docs
