"""Star-schema builders: pure functions from the event log and song catalog to
the rows of the fact and dimension tables.

They accept either the landed tables (text user ids, double numbers) or the
typed staging tables; every column is converted to its declared type here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence import schemas
from cadence.functions import text, timefmt
from cadence.operators.identity import with_time_identity

PLAY_PAGE = "NextSong"


def filter_plays(log: DataFrame, page: str = PLAY_PAGE) -> DataFrame:
    """Play events: rows whose page equals ``page`` exactly; a null page is dropped."""
    return log.where(F.col("page") == F.lit(page))


def match_plays(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join each play to every catalog row with the same title and artist name.

    Matching is exact (case, blanks and Unicode count) and a null never matches.
    Several catalog rows give several results, and unmatched plays vanish. The
    join strategy is left to the optimizer: the catalog is broadcast only when
    its measured size is under the broadcast threshold, and adaptive execution
    splits skewed partitions of a sort-merge join.
    """
    songs = catalog.select(
        F.col("title").alias("_title"),
        F.col("artist_name").alias("_artist_name"),
        F.col("song_id"),
        F.col("artist_id"),
    )
    cond = (F.col("song") == F.col("_title")) & (F.col("artist") == F.col("_artist_name"))
    return plays.join(songs, cond, "inner")


def songplay_columns() -> list:
    """The eight fact columns, computed from a matched play."""
    return [
        timefmt.start_time("ts").alias("start_time"),
        text.user_id_int("userId").alias("user_id"),
        F.col("level"),
        F.col("song_id"),
        F.col("artist_id"),
        F.col("sessionId").try_cast("int").alias("session_id"),
        F.col("location"),
        F.col("userAgent").alias("user_agent"),
    ]


def songplay_rows(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct matched plays, without ids: one row per distinct eight-column value."""
    return matched_rows(log, catalog).distinct()


def matched_rows(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """The fact columns of every matched play, repeated rows included."""
    return match_plays(filter_plays(log), catalog).select(*songplay_columns())


def build_songplays(log: DataFrame, catalog: DataFrame, start: int = 0, partitions: int | None = None) -> DataFrame:
    """The songplays fact rows with unique, repeatable ``songplay_id`` values."""
    return with_time_identity(matched_rows(log, catalog), "songplay_id", schemas.SONGPLAY_KEY, start=start, partitions=partitions)


def build_users(log: DataFrame) -> DataFrame:
    """Distinct user attributes over all plays, matched or not.

    A user whose level changed has one row per level, so ``user_id`` is not unique.
    """
    return filter_plays(log).select(
        text.user_id_int("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        F.col("gender"),
        F.col("level"),
    ).distinct()


def build_songs(catalog: DataFrame) -> DataFrame:
    """Distinct song records of the whole catalog; duration is rounded first."""
    return catalog.select(
        F.col("song_id"),
        F.col("title"),
        F.col("artist_id"),
        F.col("year").try_cast("int").alias("year"),
        F.col("duration").try_cast(schemas.NUMERIC).alias("duration"),
    ).distinct()


def build_artists(catalog: DataFrame) -> DataFrame:
    """Distinct artist records of the whole catalog; coordinates are rounded first."""
    return catalog.select(
        F.col("artist_id"),
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").try_cast(schemas.NUMERIC).alias("latitude"),
        F.col("artist_longitude").try_cast(schemas.NUMERIC).alias("longitude"),
    ).distinct()


def time_parts(start: str = "start_time") -> list:
    return [
        F.col(start),
        timefmt.extract_hour(start).alias("hour"),
        timefmt.extract_day(start).alias("day"),
        timefmt.extract_week(start).alias("week"),
        timefmt.extract_month(start).alias("month"),
        timefmt.extract_year(start).alias("year"),
        timefmt.extract_weekday(start).alias("weekday"),
    ]


def build_time(songplays: DataFrame) -> DataFrame:
    """One row per distinct start time of the fact rows, with its calendar parts."""
    return songplays.select("start_time").distinct().select(*time_parts())
