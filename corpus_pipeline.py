"""Build a training mix from raw documents in five stages. Usage: `spark-submit corpus_pipeline.py CORPUS OUTPUT`.

The corpus directory contains `documents`, `labels` and `benchmark`. Each stage reads the previous stage's output.
All stages process the full text, pass through any other columns, and return empty output for empty input.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from cdcmart.llm.decontamination import decontaminate
from cdcmart.llm.frames import read_table, steps
from cdcmart.llm.mixing import assign_cyclic_weights, mix_sources
from cdcmart.llm.near_duplicates import remove_near_duplicates
from cdcmart.llm.quality import filter_by_quality, train_quality_model
from cdcmart.llm.repeats import remove_repeats
from cdcmart.session import build_session
from cdcmart.sinks.scratch import materialize

# Roughly the minimum size of 50 words, so that any longer repeated passage is removed.
MIN_REPEAT_BYTES = 250


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects.

    Scores depend only on the text, so duplicate rows are kept or dropped together. Null text is scored as empty.
    A score of exactly 0.5 passes; every document gets that score when there are no labels.
    """
    return filter_by_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates.

    Documents are ordered by ascending id, nulls last, with ties broken by text hash. Identical rows count as
    duplicates. Null texts and texts without words are never clustered and are always kept.
    """
    return remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each passage, using the same document order, and update `n_chars`.

    Documents reduced to whitespace are dropped. Null and empty texts are kept; duplicate rows are trimmed identically.
    """
    return remove_repeats(docs, MIN_REPEAT_BYTES)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that quote a benchmark item.

    Each row is checked on its text alone, including duplicate rows and null ids. Null and empty texts are kept.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, returning one row per sampled `copy`.

    Null is treated as a regular source. Duplicate rows and null ids count as separate documents, a seeded hash breaks
    ties on length, and texts without words are never sampled. An existing `copy` column is overwritten.
    """
    return mix_sources(docs, assign_cyclic_weights(docs))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each result as Parquet in the shared scratch directory."""
    *cleaning_stages, (last_name, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with steps(spark) as materialize_step:
        for name, stage in cleaning_stages:
            docs = materialize_step(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)


if __name__ == "__main__":
    corpus, output = sys.argv[1:]
    run(build_session(), corpus).write.parquet(output)
