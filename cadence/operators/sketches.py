"""Approximate aggregates for the full log: mergeable sketches combined
partially before each shuffle, so memory per group stays bounded.

* distinct listeners: HyperLogLog sketches (``hll_sketch_agg``), exact for
  small counts;
* length quantiles: Greenwald-Khanna summaries (``percentile_approx``);
* heavy hitters: frequent-item summaries (``approx_top_k``).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions import timefmt
from cadence.operators.activity import is_play, known


def approx_distinct_listeners_daily(log: DataFrame, lg_k: int = 12) -> DataFrame:
    plays = log.where(is_play() & known())
    per = plays.groupBy(timefmt.utc_day("ts").alias("day"), "song", "artist").agg(
        F.hll_sketch_agg("userId", lg_k).alias("_sk")
    )
    return per.select("day", "song", "artist", F.hll_sketch_estimate("_sk").cast("double").alias("approx_listeners"))


def approx_song_length_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    plays = log.where(is_play() & F.col("length").isNotNull())
    q = F.percentile_approx("length", [0.25, 0.5, 0.75, 0.99], accuracy)
    out = plays.groupBy("level").agg(F.count(F.lit(1)).alias("plays"), q.alias("_q"))
    return out.select(
        "level", "plays", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])]
    )


def approx_top_songs(log: DataFrame, share: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Songs with at least ``share`` of all plays, each count off by at most ``error`` of all plays.

    One pass; the summary's size depends on ``error`` alone. A (song, artist)
    pair is summarised by its JSON text, which leaves nulls out and so keeps
    them apart from every string.
    """
    # The summary's error is 3.5 over its slots, three quarters of which may be in use.
    tracked = math.ceil(0.75 * 3.5 / error)
    most = math.ceil(1 / (share - error))
    plays = log.where(is_play()).select(F.to_json(F.struct("song", "artist")).alias("pair"))
    top = plays.agg(F.expr(f"approx_top_k(pair, {most}, {max(tracked, most)})").alias("top"), F.count(F.lit(1)).alias("n"))
    each = top.select("n", F.explode("top").alias("t")).where(F.col("t.count") >= F.lit(share) * F.col("n"))
    pair = F.from_json("t.item", "song string, artist string").alias("pair")
    return each.select(pair, F.col("t.count").cast("double").alias("est_plays")).select("pair.song", "pair.artist", "est_plays")


def stratified_sample_by_level(
    log: DataFrame, fractions: dict[str, float] | None = None, seed: int = 42
) -> DataFrame:
    """Keep each play independently with its level's fraction (other levels: 0).

    A hash of the seed, the row and the number of its copy decides, so the
    sample doesn't depend on how the log is stored or partitioned.
    """
    fractions = fractions or {"free": 0.01, "paid": 0.10}
    cols = ["userId", "level", "song", "artist", "ts", "sessionId"]
    rows = log.where(is_play() & F.col("level").isin(*fractions)).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    copies = rows.select(*cols, F.explode(F.sequence(F.lit(1).cast("bigint"), "_n")).alias("_copy"))
    draw = F.pmod(F.xxhash64(F.lit(seed), *cols, "_copy"), F.lit(1 << 53)) / F.lit(float(1 << 53))
    fraction = F.element_at(F.create_map(*[F.lit(x) for pair in fractions.items() for x in pair]), F.col("level"))
    return copies.where(draw < fraction).select(*cols)
