"""Competition ranks and top-k with ties, without a window over all items.

``rank = 1 + number of items in the group with a strictly greater score``.
The items are stored once, as they are read several times and often come from
a long log. The rank depends only on the score value, so ranks are computed on the histogram
of score values per group (one row per distinct score, far fewer than items)
and joined back. Keeping ``rank <= k`` keeps every tie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.session import stored


def competition_rank(
    df: DataFrame, score: str, groups: Sequence[str] = (), k: int | None = None, out: str = "rank"
) -> DataFrame:
    """Add ``out`` = 1 + items of the same group with a greater ``score``; keep ranks <= k."""
    df = stored(df, "scores")
    hist = df.groupBy(*groups, score).agg(F.count(F.lit(1)).alias("_n"))
    greater = Window.partitionBy(*groups).orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        *groups, score, (F.lit(1) + F.coalesce(F.sum("_n").over(greater), F.lit(0))).cast("int").alias(out)
    )
    if k is not None:
        ranks = ranks.where(F.col(out) <= F.lit(k))
    return df.join(ranks, [*groups, score], "inner")
