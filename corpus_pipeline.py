"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output, and the corpus table directory.
All stages except the last preserve their input columns. Empty input produces empty output; see the
operator docstrings for null and duplicate handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.command import run_from_command_line
from eventlens.llm.frames import transform_preserving_columns
from eventlens.llm.jaccard import drop_near_duplicates
from eventlens.llm.lines import HAS_WORD, dedupe_lines
from eventlens.llm.mixing import replicate_rows
from eventlens.llm.queries import read_table, token_digests, training_mix, with_quality
from eventlens.workspace import new_staging_path, tidying_up


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or unlike those labelled high quality."""
    return transform_preserving_columns(
        docs, ["text"], lambda df: with_quality(df, sf_dir).filter("kept")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first, and drop documents left with no words as a result."""

    def drop_duplicate_lines(df: DataFrame) -> DataFrame:
        is_changed = F.col("n_removed_lines") > 0
        deduplicated = dedupe_lines(df).filter(
            ~is_changed | F.col("text").rlike(HAS_WORD)
        )
        return deduplicated.withColumn("n_chars", F.length("text").cast("long"))

    return transform_preserving_columns(
        docs, ["doc_id", "text", "n_chars"], drop_duplicate_lines
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% five-word shingle similarity)."""
    return transform_preserving_columns(docs, ["doc_id", "text"], drop_near_duplicates)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target source weights."""
    required_cols = ["doc_id", "text", "source"]
    return transform_preserving_columns(
        docs, required_cols, lambda df: replicate_rows(training_mix(df))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the packed token ids, token count and digests for each row of the training mix."""
    return token_digests(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each result as Parquet.

    A stage's intermediate data is cleaned up as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_staging_path(spark, name)
        with tidying_up():
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run_from_command_line({"pipeline": run})
