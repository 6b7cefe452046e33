"""Build a training mixture from raw documents: filter, deduplicate, decontaminate and sample.

Each stage takes the session, the previous stage's output, and the folder of input tables.
It returns the retained rows with the same columns as its input, regardless of their names.

Texts are never truncated, and empty input produces empty output. Null and empty texts pass the filters
but are never sampled. Rows with a null id are processed normally but never match as near-duplicates.
A null source or language forms its own stratum. Near-deduplication keeps one copy of duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cardfolio.llm.decontamination import drop_contaminated
from cardfolio.llm.lines import drop_duplicate_lines
from cardfolio.llm.minhash import drop_near_duplicates
from cardfolio.llm.mixing import sample_mixture
from cardfolio.llm.queries import balanced_mixture, read
from cardfolio.llm.steps import stored
from cardfolio.llm.toxicity import drop_toxic, train_toxicity


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on ``labels``. Keep all if there are no labels."""
    return drop_toxic(docs, train_toxicity(docs, read(spark, sf_dir, "labels")))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence.

    Documents that lose all their words are dropped; those that had none to begin with are kept.
    """
    return drop_duplicate_lines(docs).withColumn("n_chars", length("text").cast("long"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% five-word shingle overlap) and all empty ones."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item or contain a shorter item in full."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, balanced by source, language and topic. Documents without words are never sampled."""
    return sample_mixture(docs, balanced_mixture())


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is materialized as Parquet and read back by the next stage."""
    run_stage = stored(lambda docs, stage: stage(spark, docs, sf_dir))
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = run_stage(docs, stage)
    return docs
