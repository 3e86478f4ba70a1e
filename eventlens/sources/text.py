"""Read and write LF-delimited UTF-8 text files, such as JSON Lines."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.sources.tables import batch_limit_options

_TEXT_SOURCE_OPTIONS = {"format": "text", "lineSep": "\n"}
_SCHEMA = "line_text string"


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a DataFrame with a single string column to a new folder, one line per row."""
    lines.write.save(path, **_TEXT_SOURCE_OPTIONS)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files in a folder into a `line_text` column, one row per line."""
    return spark.read.load(path, schema=_SCHEMA, **_TEXT_SOURCE_OPTIONS)


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream the lines of the files in a folder, processing each file once."""
    return spark.readStream.load(
        path, schema=_SCHEMA, **_TEXT_SOURCE_OPTIONS, **batch_limit_options(spark)
    )
