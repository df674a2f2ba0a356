"""Readers for the landed zone: one Parquet dataset per table under a folder.

Only the columns a job selects are read (column pruning) and filters on them
reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def listen_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed activity log, one row per JSON record."""
    return read_landed(spark, data_dir, "listen_log")


def song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed song catalog, one row per song record."""
    return read_landed(spark, data_dir, "song_catalog")


def incoming_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """New raw log files as (file_path, line_no, line) rows."""
    return read_landed(spark, data_dir, "incoming_log_lines")


def incoming_song_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """New raw song files as (file_path, content) rows."""
    return read_landed(spark, data_dir, "incoming_song_docs")


def log_jsonpaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered JSON path list of the event load: (position, path)."""
    return read_landed(spark, data_dir, "log_jsonpaths")


def file_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery log of every raw file."""
    return read_landed(spark, data_dir, "file_arrivals")
