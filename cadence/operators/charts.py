"""Reports over the fact rows and the song catalog: charts, rollups, catalog
quality and match diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions import text, timefmt
from cadence.operators import graph, ranking, similarity, star
from cadence.operators.activity import is_play, known_user_id


def plays_by_hour_and_weekday(fact: DataFrame) -> DataFrame:
    per = fact.groupBy(
        timefmt.extract_weekday("start_time").alias("weekday"), timefmt.extract_hour("start_time").alias("hour")
    ).agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("users"))
    # At most 7 x 24 rows, so one window over all of them is bounded.
    total = F.sum("plays").over(Window.partitionBy())
    return per.withColumn("share", F.col("plays") / total)


def top_songs(fact: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    per = fact.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners")
    )
    ranked = ranking.competition_rank(per, "plays", k=k)
    titles = catalog.groupBy("song_id").agg(F.min("title").alias("title"))
    return ranked.join(titles, "song_id", "left").select("rank", "song_id", "title", "plays", "listeners")


def top_artists(fact: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    per = fact.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        F.count_distinct("song_id").alias("songs"),
    )
    ranked = ranking.competition_rank(per, "plays", k=k)
    names = catalog.groupBy("artist_id").agg(F.min("artist_name").alias("name"))
    return ranked.join(names, "artist_id", "left").select("rank", "artist_id", "name", "plays", "listeners", "songs")


def top_songs_per_week(fact: DataFrame, k: int = 5) -> DataFrame:
    week = timefmt.week_monday(F.to_date("start_time")).alias("week_start")
    per = fact.groupBy(week, "song_id").agg(F.count(F.lit(1)).alias("plays"))
    chart = ranking.competition_rank(per, "plays", groups=["week_start"], k=k)
    prev = chart.select(
        F.date_add("week_start", 7).alias("week_start"), "song_id", F.col("rank").alias("prev_rank")
    )
    return chart.join(prev, ["week_start", "song_id"], "left").select(
        "week_start", "rank", "song_id", "plays", "prev_rank"
    )


def plays_rollup_year_month_level(fact: DataFrame) -> DataFrame:
    parts = fact.select(
        timefmt.extract_year("start_time").alias("year"),
        timefmt.extract_month("start_time").alias("month"),
        "level",
        "user_id",
    )
    return parts.rollup("year", "month", "level").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("user_id").alias("users"),
    )


def cumulative_song_plays(fact: DataFrame) -> DataFrame:
    """Running daily plays per song; each song has at most one row per day of the period."""
    daily = fact.groupBy("song_id", F.to_date("start_time").alias("day")).agg(F.count(F.lit(1)).alias("plays"))
    w = Window.partitionBy("song_id").orderBy("day")
    return daily.select(
        "song_id",
        "day",
        "plays",
        F.sum("plays").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cumulative_plays"),
        F.row_number().over(w).alias("day_rank"),
    )


def plays_by_release_decade(fact: DataFrame, catalog: DataFrame) -> DataFrame:
    years = star.build_songs(catalog).groupBy("song_id").agg(F.max("year").alias("year"))
    joined = fact.select("song_id").join(years, "song_id", "left")
    decade = F.when(F.col("year") > 0, (F.col("year") - F.col("year") % F.lit(10))).cast("int").alias("decade")
    return joined.groupBy(decade).agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("song_id").alias("songs"))


def songs_never_played(fact: DataFrame, catalog: DataFrame) -> DataFrame:
    played = fact.select("song_id").distinct()
    songs = catalog.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(
        F.min("title").alias("title"), F.min("artist_id").alias("artist_id"), F.max("year").alias("year")
    )
    return songs.join(played, "song_id", "left_anti")


def unmatched_plays(log: DataFrame, catalog: DataFrame) -> DataFrame:
    plays = log.where(is_play())
    keys = catalog.select(F.col("title").alias("_t"), F.col("artist_name").alias("_a")).distinct()
    cond = (F.col("song") == F.col("_t")) & (F.col("artist") == F.col("_a"))
    return plays.join(keys, cond, "left_anti")


def unmatched_plays_report(log: DataFrame, catalog: DataFrame) -> DataFrame:
    return unmatched_plays(log, catalog).groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(known_user_id()).alias("users"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def similar_song_matches(log: DataFrame, catalog: DataFrame, threshold: float = 0.6) -> DataFrame:
    """The catalog song with the most words in common for each played song that the exact match loses."""
    lost = unmatched_plays(log, catalog).where(F.col("song").isNotNull() & F.col("artist").isNotNull())
    lost = lost.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays")).withColumn("words", similarity.word_set("song", "artist"))
    songs = catalog.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
    songs = songs.groupBy(similarity.word_set("title", "artist_name").alias("words")).agg(F.min("song_id").alias("song_id"))
    pairs = similarity.similar_sets(lost, songs, threshold).join(songs.withColumnRenamed("words", "right_words"), "right_words")
    best = pairs.groupBy(F.col("left_words").alias("words")).agg(F.min(F.struct(-F.col("similarity"), "song_id")).alias("best"))
    return lost.join(best, "words").select("song", "artist", "best.song_id", (-F.col("best.col1")).alias("similarity"), "plays")


def case_insensitive_match_candidates(log: DataFrame, catalog: DataFrame) -> DataFrame:
    pairs = (
        unmatched_plays(log, catalog)
        .where(F.col("song").isNotNull() & F.col("artist").isNotNull())
        .groupBy("song", "artist")
        .agg(F.count(F.lit(1)).alias("plays"))
        .withColumn("_ns", text.normalized("song"))
        .withColumn("_na", text.normalized("artist"))
    )
    songs = (
        catalog.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
        .select(
            text.normalized("title").alias("_ns"), text.normalized("artist_name").alias("_na"), "song_id"
        )
        .distinct()
    )
    return pairs.join(songs, ["_ns", "_na"]).select("song", "artist", "song_id", "plays")


def artist_payout_shares(fact: DataFrame) -> DataFrame:
    """(month, artist_id, plays, listeners, pool_share, user_share) of paid plays.

    ``pool_share`` divides a month's income by plays. For ``user_share`` each
    subscriber's equal part of it is divided by their own plays.
    """
    paid = fact.where((F.col("level") == "paid") & F.col("user_id").isNotNull())
    # A song held under two ids gives two facts, but was played once.
    plays = paid.select("start_time", "user_id", "session_id", "artist_id").distinct()
    month = F.trunc("start_time", "month").alias("month")
    own = plays.groupBy(month, "user_id", "artist_id").agg(F.count(F.lit(1)).alias("n"))
    users = own.groupBy("month", "user_id").agg(F.sum("n").alias("user_plays"))
    months = users.groupBy("month").agg(F.sum("user_plays").alias("month_plays"), F.count(F.lit(1)).alias("users"))
    artists = own.join(users, ["month", "user_id"]).groupBy("month", "artist_id").agg(
        F.sum("n").alias("plays"), F.count(F.lit(1)).alias("listeners"), F.sum(F.col("n") / F.col("user_plays")).alias("parts")
    )
    return artists.join(months, "month").select(
        "month", "artist_id", "plays", "listeners", (F.col("plays") / F.col("month_plays")).alias("pool_share"), (F.col("parts") / F.col("users")).alias("user_share")
    )


def master_songs(catalog: DataFrame) -> DataFrame:
    """(song_id, master_id): the least id of the songs that share title and artist name with it, also through others."""
    names = catalog.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
    shared = graph.incidence_components(names.select(F.struct("title", "artist_name").alias("s"), F.col("song_id").alias("v")).distinct())
    every = catalog.select("song_id").distinct()
    return every.join(shared.withColumnRenamed("v", "song_id"), "song_id", "left").select("song_id", F.coalesce("component", "song_id").alias("master_id"))


def catalog_title_collisions(catalog: DataFrame) -> DataFrame:
    pairs = catalog.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull()).select(
        "title", "artist_name", "song_id"
    ).distinct()
    out = pairs.groupBy("title", "artist_name").agg(
        F.array_sort(F.collect_set("song_id")).alias("song_ids"), F.count("song_id").alias("n_ids")
    )
    return out.where(F.col("n_ids") >= 2)


def _distinct_with_null(c: str):
    return F.count_distinct(c) + F.max(F.col(c).isNull()).cast("bigint")


def artist_name_conflicts(catalog: DataFrame) -> DataFrame:
    per = catalog.groupBy("artist_id").agg(
        F.array_sort(F.collect_set("artist_name")).alias("names"),
        _distinct_with_null("artist_name").alias("n_names"),
        _distinct_with_null("artist_location").alias("n_locations"),
        _distinct_with_null("artist_latitude").alias("_n_lat"),
        _distinct_with_null("artist_longitude").alias("_n_lon"),
    )
    many = (F.col("n_names") >= 2) | (F.col("n_locations") >= 2) | (F.col("_n_lat") >= 2) | (F.col("_n_lon") >= 2)
    return per.where(many).select("artist_id", "names", "n_names", "n_locations")
