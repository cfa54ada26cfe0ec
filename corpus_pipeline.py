"""Build a training mix from raw documents using five ``deckstrata.llm`` stages.

Each stage consumes the full output of the previous one. Cheap filters run first, so that
near-duplicate detection sees no exact duplicates and the mix is computed on the final training data.

All stages but the last only filter rows, preserving values and any extra columns. The first stage
drops null and empty texts and the second drops duplicate rows; a stage run on its own handles such
rows as documented by its operator. Empty input produces empty output.

    spark-submit corpus_pipeline.py <folder with documents and benchmark> <new output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from deckstrata.llm.decontamination import drop_contaminated
from deckstrata.llm.exact_dedup import drop_exact_duplicates
from deckstrata.llm.language import drop_unidentified, fit_language_model
from deckstrata.llm.near_dedup import drop_near_duplicates
from deckstrata.llm.queries import (
    read_benchmark_items,
    read_documents,
    plan_training_mix,
)
from deckstrata.session import build_session
from deckstrata.sources.parquet import parquet_writer
from deckstrata.sources.scratch import short_lived_stores, store


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the documents' labels and drop unidentified texts."""
    return drop_unidentified(docs, fit_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the smallest id."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_benchmark_items(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the mix, with its ``epoch`` and ``position``."""
    return plan_training_mix(docs).documents()


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``sf_dir``, materializing each as Parquet in the shared scratch folder."""
    docs = read_documents(spark, sf_dir)
    previous_output = None
    for _, stage in STAGES:
        with short_lived_stores():
            stage_output = store(stage(spark, docs, sf_dir), lasting=True)
        if previous_output:
            previous_output.release()
        docs = stage_output.rows
        previous_output = stage_output
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder for the mix, which must not exist yet")
    args = parser.parse_args()
    parquet_writer(run(build_session("corpus-pipeline"), args.data)).save(args.output)


if __name__ == "__main__":
    main()
