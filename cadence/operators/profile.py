"""Column profiles of a table: nulls, empty strings, distinct values, extremes
and longest text, for every column.

One pass takes everything but the distinct values. Those are counted column by
column, each count reading its own column only: counted together, they would
copy every row once for each column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def double_text(c: Column) -> Column:
    """A double as text in shortest round-trip form, without exponent between 1e-4 and 1e16."""
    plain = F.regexp_replace(c.cast("decimal(38,20)").cast("string"), r"(\.\d*?)0+$", "$1")
    plain = F.regexp_replace(plain, r"\.$", ".0")
    a = F.abs(c)
    use_plain = ((a >= 1e7) & (a < 1e16)) | ((a >= 1e-4) & (a < 1e-3))
    return F.when(use_plain, plain).otherwise(c.cast("string"))


def _text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return double_text(c.cast("double"))
    return c.cast("string")


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, rows, nulls, empties, distinct_values, min_value, max_value, max_bytes)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        is_str = isinstance(f.dataType, T.StringType)
        aggs += [
            F.count_if(c.isNull()).alias(f"n{i}"),
            (F.count_if(c == F.lit("")) if is_str else F.lit(0).cast("bigint")).alias(f"e{i}"),
            F.min(c).alias(f"lo{i}"),
            F.max(c).alias(f"hi{i}"),
            (F.max(F.octet_length(c)).cast("bigint") if is_str else F.lit(None).cast("bigint")).alias(f"b{i}"),
        ]
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"n{i}").cast("bigint").alias("nulls"),
                F.col(f"e{i}").cast("bigint").alias("empties"),
                _text(F.col(f"lo{i}"), f.dataType).alias("min_value"),
                _text(F.col(f"hi{i}"), f.dataType).alias("max_value"),
                F.col(f"b{i}").alias("max_bytes"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    distinct = [
        df.select(F.col(f"`{c}`").alias("_c")).agg(F.lit(c).alias("column_name"), F.count_distinct("_c").alias("distinct_values"))
        for c in df.columns
    ]
    told = one.select(F.col("_rows").cast("bigint").alias("rows"), F.inline(rows))
    return told.join(reduce(DataFrame.unionByName, distinct), "column_name").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "rows",
        "nulls",
        "empties",
        "distinct_values",
        "min_value",
        "max_value",
        "max_bytes",
    )
