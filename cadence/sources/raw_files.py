"""Readers of raw JSON files from a storage location (nested folders included).

Log files become ``(file_path, line_no, line)`` rows and song files
``(file_path, content)`` rows, the shapes the JSON loaders take. Log files are
read as splittable text, so one large file spreads over many tasks while every
line keeps its exact number; song files are documents and are read whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(path)
    )


def count_files(spark: SparkSession, path: str, pattern: str = "*.json") -> int:
    """The number of files under ``path`` that aren't empty; their contents are not read."""
    return _files(spark, path, pattern).select("path").count()


def relative_path(path_col: Column, root: str) -> Column:
    """A file URI as a path relative to ``root`` (unchanged when outside it)."""
    prefix = root[len("file:"):] if root.startswith("file:") else root
    prefix = prefix.rstrip("/") + "/"
    path = F.regexp_replace(path_col, r"^file:(//)?", "")
    return F.when(F.instr(path, prefix) == 1, F.substring(path, len(prefix) + 1, 1 << 20)).otherwise(path)


def split_lines(text: DataFrame, root: str) -> DataFrame:
    """(file_path, _block, line) of a text-source read, paths relative to ``root``."""
    return text.select(
        relative_path(F.col("_metadata.file_path"), root).alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
    )


def number_lines(rows: DataFrame) -> DataFrame:
    """(file_path, line_no, line) of :func:`split_lines` rows, numbered from 1 in each file.

    Within one split Spark reads lines in file order, and a row's increasing
    id is contiguous inside its split. A line's number is its position in its
    split plus the line counts of the file's earlier splits, taken from one
    small row per split. These are sent to the lines, so that lines stay in
    their splits, which Spark makes about equally long. ``rows`` must hold every
    split of each of its files.
    """
    rows = rows.withColumn("_id", F.monotonically_increasing_id())
    splits = rows.groupBy("file_path", "_block").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    return rows.join(F.broadcast(splits), ["file_path", "_block"]).select(
        "file_path", (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("bigint").alias("line_no"), "line"
    )


def read_log_files(spark: SparkSession, path: str, pattern: str = "*.json") -> DataFrame:
    """Every line of every log file under ``path``, numbered from 1 in each file.

    Files are read as splittable text, so one large file spreads over many
    tasks; lines end at ``\\n`` only, so a ``\\r`` stays part of its line.
    """
    text = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .option("lineSep", "\n")
        .text(path)
    )
    return number_lines(split_lines(text, path))


def read_song_files(spark: SparkSession, path: str, pattern: str = "*.json") -> DataFrame:
    """Every song file under ``path`` as one text row."""
    files = _files(spark, path, pattern)
    return files.select(
        relative_path(F.col("path"), path).alias("file_path"), F.decode(F.col("content"), "UTF-8").alias("content")
    )
