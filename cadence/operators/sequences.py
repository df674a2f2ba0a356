"""Ordered scans per key that stay distributed when one key is hot.

A window ``PARTITION BY key ORDER BY ts`` puts every row of a key into one
task; a shared kiosk account holding a tenth of the log would then be one
task. These operators cut each key's rows into chunks of an order column
(for example hours of ``ts``), scan inside each (key, chunk), and carry what
crosses a chunk boundary through a per-(key, chunk) summary, which has one row
per chunk instead of one per event.

The chunk column must be non-decreasing in the scan order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    chunk: str,
    out: str = "_prev",
) -> DataFrame:
    """Add ``out``: a struct of the ``carry`` columns of the row before, per key.

    ``out`` is null only for a key's first row. Rows that tie on ``order``
    must be interchangeable for the caller's purpose.
    """
    inner = Window.partitionBy(*keys, chunk).orderBy(*_cols(order))
    rec = F.struct(*_cols(carry))
    ordkey = F.struct(*_cols(order))
    with_lag = df.withColumn(out, F.lag(rec).over(inner))
    # Last row of each (key, chunk), then the last row of the previous non-empty chunk.
    last = df.groupBy(*keys, chunk).agg(F.max_by(rec, ordkey).alias("_last"))
    across = Window.partitionBy(*keys).orderBy(chunk)
    carried = last.select(*keys, chunk, F.lag("_last").over(across).alias("_carried"))
    joined = with_lag.join(carried, [*keys, chunk], "left")
    return joined.withColumn(out, F.coalesce(F.col(out), F.col("_carried"))).drop("_carried")


def last_value(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, chunk: str, out: str) -> DataFrame:
    """Add ``out``: the last non-null ``value`` per key up to and including each row, in ``order``."""
    inner = Window.partitionBy(*keys, chunk).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, 0)
    within = df.withColumn("_within", F.last(value, ignorenulls=True).over(inner))
    ends = df.where(F.col(value).isNotNull()).groupBy(*keys, chunk).agg(F.max_by(value, F.struct(*_cols(order))).alias("_end"))
    # Every chunk gets the last value of those before it, also if it has none itself.
    chunks = df.select(*keys, chunk).distinct().join(ends, [*keys, chunk], "left")
    before = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    earlier = chunks.select(*keys, chunk, F.last("_end", ignorenulls=True).over(before).alias("_earlier"))
    return within.join(earlier, [*keys, chunk], "left").withColumn(out, F.coalesce("_within", "_earlier")).drop("_within", "_earlier")


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    value: str,
    chunk: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the inclusive running sum of ``value`` per key in ``order``.

    Rows that tie on ``order`` are summed in an arbitrary but fixed order;
    give a total order when the partial sums of tied rows matter.
    """
    inner = Window.partitionBy(*keys, chunk).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, 0)
    within = df.withColumn("_within", F.sum(value).over(inner))
    totals = df.groupBy(*keys, chunk).agg(F.sum(value).alias("_chunk_total"))
    before = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, chunk, F.coalesce(F.sum("_chunk_total").over(before), F.lit(0)).alias("_offset"))
    joined = within.join(offsets, [*keys, chunk], "left")
    return joined.withColumn(out, F.col("_offset") + F.col("_within")).drop("_offset", "_within")


def gap_sessions(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    gap: int,
    chunk_ms: int = 3_600_000,
    session_col: str = "session_no",
) -> DataFrame:
    """Number each key's rows into sessions split by gaps of at least ``gap``.

    A row starts a session when it is its key's first row or its ``ts`` is at
    least ``gap`` after the previous row's. Equal ``ts`` never splits.
    """
    chunked = df.withColumn("_chunk", F.floor(F.col(ts) / F.lit(chunk_ms)))
    prev = previous_row(chunked, keys, [ts], [ts], "_chunk", "_p")
    starts = prev.withColumn(
        "_start",
        F.when(F.col("_p").isNull() | (F.col(ts) - F.col(f"_p.{ts}") >= F.lit(gap)), F.lit(1)).otherwise(F.lit(0)),
    )
    # Among rows with one ts only the first can start a session, so it sorts first.
    numbered = running_sum(starts, keys, [F.col(ts), F.col("_start").desc()], "_start", "_chunk", session_col)
    return numbered.withColumn(session_col, F.col(session_col).cast("int")).drop("_p", "_start", "_chunk")
