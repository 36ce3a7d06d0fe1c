"""Build a training mix from raw documents in five stages.

Each stage takes the Spark session, the previous stage's output and the input table directory, and
returns documents with the same columns. Handling of nulls, duplicate rows and empty tables is
defined by the stage's operator.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from rollscore.llm.decontamination import decontaminate
from rollscore.llm.jaccard_join import drop_near_duplicates
from rollscore.llm.language import LanguageModel, drop_unidentified
from rollscore.llm.line_dedup import dedup_lines
from rollscore.llm.mixing import assign_round_robin_weights, mix_sources
from rollscore.llm.queries import WEIGHT_CYCLE, is_held_out
from rollscore.runtime import short_lived_shuffles
from rollscore.sources.folders import new_scratch_path, scratch_scope
from rollscore.sources.published import PublishedTable
from rollscore.sources.warehouse import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the document labels and drop documents it cannot identify."""
    return drop_unidentified(docs, LanguageModel.fit(docs.where(~is_held_out())))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each line's first occurrence, drop documents left empty and recompute ``n_chars``."""
    deduped = dedup_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped
    return deduped.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with text from the ``benchmark`` table."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to the target source weights. Each document appears zero, one or two times."""
    return mix_sources(docs, assign_round_robin_weights(docs, WEIGHT_CYCLE))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", delete_repeated_lines),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_quotes),
    ("source_mix", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on the ``documents`` table and publish each result under its stage name.

    Stages already published in ``output`` are skipped, so an interrupted run can be resumed. Use a
    different directory for different input. The default is a new directory in shared storage. A
    stage's intermediate tables and shuffle files are cleaned up as soon as it finishes.
    """
    results = PublishedTable(spark, output or new_scratch_path(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = results.child(name)
        if not table.versions:
            with scratch_scope(spark), short_lived_shuffles(spark):
                table.publish(stage(spark, docs, sf_dir))
        docs = table.read()
    return docs


def main() -> None:
    """Run the pipeline from the command line and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="the folder for the results; name it again to resume"
    )
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    run(spark, args.tables, args.output)
    for name, _ in STAGES:
        table = PublishedTable(spark, args.output).child(name)
        print(name, table.read().count(), table.folder(), sep="\t")


if __name__ == "__main__":
    main()
