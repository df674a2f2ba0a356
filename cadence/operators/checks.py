"""Data checks for the star tables: required columns, duplicate keys, orphan
keys and row counts. Each is a distributed aggregate or join; nothing but the
small result reaches the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class NotNullViolation(RuntimeError):
    """A required column holds a null in rows about to be written."""


def enforce_not_null(df: DataFrame, columns: Sequence[str], table: str) -> DataFrame:
    """Make the job that evaluates ``df`` fail if a required column is null.

    The check is part of the written projection, so a violating write fails
    inside its tasks and commits nothing, without a separate pass over the data.
    """
    def guarded(c: str) -> Column:
        msg = f"NOT NULL violation: {table}.{c} is null"
        return F.when(F.col(c).isNull(), F.raise_error(F.lit(msg)).cast(df.schema[c].dataType)).otherwise(
            F.col(c)
        ).alias(c)

    required = set(columns)
    return df.select(*[guarded(c) if c in required else F.col(c) for c in df.columns])


def null_counts(df: DataFrame, columns: Sequence[str], table: str) -> DataFrame:
    """(table_name, column_name, null_rows) for each column with nulls, in one pass."""
    if not columns:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, null_rows bigint")
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns])
    return (
        counts.select(F.inline(pairs))
        .where(F.col("null_rows") > 0)
        .select(F.lit(table).alias("table_name"), "column_name", F.col("null_rows").cast("bigint"))
    )


def key_text(c: Column, dtype: T.DataType) -> Column:
    """A key value as text; timestamps as 'YYYY-MM-DD HH:MM:SS'."""
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def duplicate_keys(df: DataFrame, key: str, table: str) -> DataFrame:
    """Key values occurring in two or more rows, with their number of rows.

    A partial count per key is combined before the shuffle, so a hot key
    costs one row per task, not one row per occurrence.
    """
    dtype = df.schema[key].dataType
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") >= 2)
        .select(
            F.lit(table).alias("table_name"),
            key_text(F.col(key), dtype).alias("key_value"),
            F.col("occurrences").cast("bigint"),
        )
    )


def orphan_keys(fact: DataFrame, dimension: DataFrame, fact_key: str, dim_key: str, relationship: str) -> DataFrame:
    """Distinct fact key values with no equal dimension key; a null key is an orphan.

    Fact rows are counted per key before the anti join, so the join sees one
    row per key value, and the dimension side is reduced to its distinct keys.
    """
    dtype = fact.schema[fact_key].dataType
    per_key = fact.groupBy(F.col(fact_key).alias("_k")).agg(F.count(F.lit(1)).alias("fact_rows"))
    dim_keys = dimension.select(F.col(dim_key).alias("_d")).where(F.col("_d").isNotNull()).distinct()
    missing = per_key.join(dim_keys, per_key["_k"] == dim_keys["_d"], "left_anti")
    return missing.select(
        F.lit(relationship).alias("relationship"),
        key_text(F.col("_k"), dtype).alias("key_value"),
        F.col("fact_rows").cast("bigint"),
    )


def row_counts(tables: Mapping[str, DataFrame], expected: Mapping[str, int] | None = None) -> DataFrame:
    """(table_name, row_count, expected, ok) per table; ok when nothing is expected or it matches."""
    expected = expected or {}
    parts = []
    for name, df in tables.items():
        exp = expected.get(name)
        parts.append(
            df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.lit(exp).cast("bigint").alias("expected"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn(
        "ok", F.when(F.col("expected").isNull(), F.lit(True)).otherwise(F.col("expected") == F.col("row_count"))
    )
