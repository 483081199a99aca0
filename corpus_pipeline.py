"""Turn raw documents into a training corpus.

Each stage reads all that the one before it kept and has a say in what goes on:
toxic documents go, poor ones go, one of each group of near-copies stays,
documents with benchmark passages go, and the rest is sampled to balanced
sources, languages and topics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nudgeflow.llm.decontamination import drop_contaminated
from nudgeflow.llm.mixing import sample_mix
from nudgeflow.llm.near_copies import drop_near_copies
from nudgeflow.llm.quality import keep_good_quality
from nudgeflow.llm.storage import stored, table
from nudgeflow.llm.toxicity import drop_toxic

STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", keep_good_quality),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", sample_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus made of the folder's documents; every stage's output is stored before the next one starts."""
    documents = table(spark, folder, "documents")
    for _, stage in STAGES:
        documents = stored(stage(spark, documents, folder), "corpus-pipeline")
    return documents
