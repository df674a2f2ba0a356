"""Surrogate keys that are unique, consecutive and repeatable.

Rows get ``start + position`` in a total order of the given columns (ascending,
nulls first, strings by UTF-8 bytes). The rows are range-partitioned on the
whole order, so a hot value of the first column still spreads over several
tasks; the sorted partitions are checkpointed to the shared checkpoint folder,
which fixes each partition's contents even if a task is retried. Per-partition
row counts (one row per partition, a proven size bound) give the offsets, and
each row adds its position inside its partition. No window runs over all rows
and no step collects rows to the driver.

Rows ordered by a time of whole seconds first need no such sort: they are
placed by their time once, as the fact table is stored, and numbered there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.session import ensure_checkpoint_dir


def sorted_partitions(df: DataFrame, order_by: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Range-partition ``df`` on ``order_by`` and sort inside each partition."""
    keys = [F.col(c).asc_nulls_first() for c in order_by]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)


def with_identity(
    df: DataFrame,
    name: str,
    order_by: Sequence[str],
    start: int = 0,
    step: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add column ``name`` = ``start + step * position`` in the order ``order_by``.

    ``order_by`` must identify rows (distinct rows), so that the order is total
    and the ids do not depend on partitioning or input order.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = sorted_partitions(df, order_by, partitions).checkpoint(eager=True)
    pos = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    )
    counts = pos.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    ident = (F.lit(start) + F.lit(step) * (F.col("_off") + F.col("_pos"))).cast("bigint")
    return (
        pos.join(F.broadcast(offsets), "_pid")
        .select(ident.alias(name), *[F.col(c) for c in df.columns])
    )


def with_time_identity(df: DataFrame, name: str, order_by: Sequence[str], start: int = 0, partitions: int | None = None) -> DataFrame:
    """The distinct rows of ``df`` with column ``name`` = ``start + position`` in the order ``order_by``, which has all columns.

    The first of them is a time of whole seconds. Rows move once, to
    ``partitions`` by their time; what comes before a second is summed up within
    its day and over the days, so no window is longer than 86,400 seconds or the
    number of days.
    """
    time, *rest = order_by
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = df.select(*order_by).repartition(n, time).distinct()
    # The time is aggregated too: as a mere key, its null check in the joins would keep Spark from placing the rows once for all.
    seconds = placed.groupBy(time).agg(F.min(time).alias("_time"), F.count(F.lit(1)).alias("_n"))
    no_day = F.lit(-(2**31))
    seconds = seconds.select("_time", "_n", F.coalesce(F.unix_date(F.to_date("_time")), no_day).alias("_day")).repartition("_day")
    days = seconds.groupBy("_day").agg(F.sum("_n").alias("_n"), F.max("_time").alias("_last"))
    earlier = Window.orderBy(F.col("_last").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("_day", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_days"))
    same_day = Window.partitionBy("_day").orderBy("_time").rowsBetween(Window.unboundedPreceding, -1)
    before = seconds.withColumn("_seconds", F.coalesce(F.sum("_n").over(same_day), F.lit(0))).join(F.broadcast(days), "_day")
    before = before.select("_time", (F.col("_days") + F.col("_seconds")).alias("_before"))
    position = F.row_number().over(Window.partitionBy(time).orderBy(*[F.col(c).asc_nulls_first() for c in rest])) - F.lit(1)
    # Rows without a time come first, so nothing is before them.
    ident = F.lit(start).cast("bigint") + F.coalesce("_before", F.lit(0)) + F.col("_position")
    numbered = placed.withColumn("_position", position).join(before, F.col(time) == F.col("_time"), "left")
    return numbered.select(ident.alias(name), *order_by)
