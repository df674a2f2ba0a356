"""What users do at the same time or one thing after the other: streams that
overlap, steps of a funnel, and events missing from a session.

All of it is worked out from summaries per user and chunk of time (or of event
numbers), so one busy account is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.operators import sequences
from cadence.operators.activity import is_play, known

HOUR_MS = 3_600_000
HOURS_MS = float(HOUR_MS)


def playing_intervals(log: DataFrame) -> DataFrame:
    """(userId, sessionId, start, end) in epoch ms of each song that a session plays.

    A song ends after its length in whole seconds or when the session's next
    song starts. Of songs that start together the longest counts.
    """
    seconds = F.when(F.isnan("length") | (F.col("length") < 0), 0).otherwise(F.round("length").try_cast("bigint"))
    plays = log.where(is_play() & known() & F.col("sessionId").isNotNull() & F.col("length").isNotNull())
    # A length beyond 64 bits lasts until the next song.
    end = F.coalesce(F.try_add("ts", F.try_multiply(seconds, F.lit(1000))), F.lit((1 << 63) - 1))
    starts = plays.groupBy("userId", "sessionId", F.col("ts").alias("start")).agg(F.max(end).alias("end"))
    # Scanned backwards, so that the row before is the session's next song.
    starts = starts.withColumn("_back", -F.col("start")).withColumn("_chunk", F.floor(F.col("_back") / HOUR_MS))
    told = sequences.previous_row(starts, ["userId", "sessionId"], ["_back"], ["start"], "_chunk", "_next")
    end = F.least("end", F.col("_next.start"))  # null is ignored
    return told.select("userId", "sessionId", "start", end.alias("end")).where(F.col("end") > F.col("start"))


def concurrent_streams(log: DataFrame) -> DataFrame:
    """Users with two or more sessions playing at one instant: how many at most, how long, and since when.

    A sweep over the starts and ends of all songs of a user: the running sum of
    +1 and -1 is the number of streams from there on.
    """
    songs = playing_intervals(log)
    edges = songs.select("userId", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))
    )))
    edges = edges.groupBy("userId", "at").agg(F.sum("change").alias("change")).where("change != 0")
    edges = edges.withColumn("_chunk", F.floor(F.col("at") / HOUR_MS))
    swept = sequences.running_sum(edges, ["userId"], ["at"], "change", "_chunk", "streams")
    now, before = F.col("streams") >= 2, F.col("streams") - F.col("change") >= 2
    # An overlap adds its end and takes away its start.
    overlap = F.when(before & ~now, F.col("at")).when(now & ~before, -F.col("at")).otherwise(0)
    return swept.groupBy(F.col("userId").alias("user_id")).agg(
        F.max("streams").alias("max_streams"), F.sum(overlap).alias("overlap_ms"), F.min(F.when(now, F.col("at"))).alias("first_overlap_ts")
    ).where("max_streams >= 2")


def funnel(log: DataFrame, pages: Sequence[str]) -> DataFrame:
    """(stage, page, users, share, mean_hours) of users who saw the pages in this order.

    A user reaches a stage with the first visit to its page after they reached
    the stage before; visits at the same moment are not after it.
    """
    if not pages:
        raise ValueError("a funnel needs at least one page")
    visits = log.where(known() & F.col("page").isin(*pages)).select("userId", "page", "ts")
    reached = visits.where(F.col("page") == pages[0]).groupBy("userId").agg(F.min("ts").alias("t1"))
    for stage, page in enumerate(pages[1:], 2):
        before = reached.where(F.col(f"t{stage - 1}").isNotNull()).select("userId", F.col(f"t{stage - 1}").alias("since"))
        later = visits.where(F.col("page") == page).join(before, "userId").where(F.col("ts") > F.col("since"))
        reached = reached.join(later.groupBy("userId").agg(F.min("ts").alias(f"t{stage}")), "userId", "left")
    hours = lambda i: (F.col(f"t{i}") - F.col(f"t{i - 1}")) / HOURS_MS if i > 1 else F.lit(None).cast("double")
    totals = reached.agg(*[x for i in range(1, len(pages) + 1) for x in (F.count(f"t{i}").alias(f"n{i}"), F.avg(hours(i)).alias(f"h{i}"))])
    share = lambda i: F.when(F.col("n1") > 0, F.col(f"n{i}") / F.col("n1"))
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("stage"), F.lit(page).alias("page"), F.col(f"n{i}").alias("users"), share(i).alias("share"), F.col(f"h{i}").alias("mean_hours"))
        for i, page in enumerate(pages, 1)
    ])))


def missing_events(parts: Sequence[DataFrame], chunk: int = 1024) -> DataFrame:
    """(session_id, last_item, found, missing, first_missing) of sessions whose event numbers have holes.

    ``parts`` hold sessionId and itemInSession. Numbers run from 0 to a
    session's greatest. They are collected in chunks of ``chunk`` numbers, and
    the chunks of a session are then looked through in the same way.
    """
    rows = reduce(DataFrame.unionByName, [p.select(F.col("sessionId").cast("bigint").alias("session_id"), F.col("itemInSession").cast("bigint").alias("item")) for p in parts])
    rows = rows.where(F.col("session_id").isNotNull() & (F.col("item") >= 0))
    number = F.floor(F.col("item") / chunk).alias("chunk")
    chunks = rows.groupBy("session_id", number).agg(F.collect_set((F.col("item") % chunk).cast("int")).alias("own"), F.max("item").alias("last"))
    hole = F.array_min(F.array_except(F.sequence(F.lit(0), F.lit(chunk - 1)), "own"))  # null if the chunk is full
    chunks = chunks.select("session_id", "chunk", F.size("own").cast("bigint").alias("found"), "last", (F.col("chunk") * chunk + hole).alias("hole"))
    nth = F.row_number().over(Window.partitionBy("session_id").orderBy("chunk")) - 1
    gap = F.when(F.col("chunk") != F.col("nth"), F.col("nth") * chunk).cast("bigint")  # whole chunks are absent before this one
    sessions = chunks.withColumn("nth", nth).groupBy("session_id").agg(
        F.max("last").alias("last_item"), F.sum("found").alias("found"), F.least(F.min("hole"), F.min(gap)).alias("first_missing")
    )
    missing = F.col("last_item") + 1 - F.col("found")
    return sessions.select("session_id", "last_item", "found", missing.alias("missing"), "first_missing").where("missing > 0")


def song_skip_rates(log: DataFrame) -> DataFrame:
    """(song, artist, plays, skipped, heard_share): how songs ended, judged by when the session's next song started.

    Songs started in the same second are not followed by each other. The last
    songs of a session are left out, as nobody knows how they ended.
    """
    second = F.expr("ts div 1000").alias("at")
    starts = log.where(is_play() & known() & F.col("sessionId").isNotNull()).select("userId", "sessionId", second, "song", "artist", "length")
    moments = starts.select("userId", "sessionId", "at").distinct().withColumn("_back", -F.col("at")).withColumn("_chunk", F.floor(F.col("_back") / 3600))
    stops = sequences.previous_row(moments, ["userId", "sessionId"], ["_back"], ["at"], "_chunk", "_next")
    stops = stops.where(F.col("_next").isNotNull()).select("userId", "sessionId", "at", (F.col("_next.at") - F.col("at")).alias("heard"))
    finite = (F.col("length") > 0) & (F.col("length") < float("inf"))  # NaN is greater than any number
    plays = starts.where(F.col("song").isNotNull() & F.col("artist").isNotNull() & finite)
    plays = plays.groupBy("userId", "sessionId", "at", "song", "artist").agg(F.max("length").alias("length"))
    return plays.join(stops, ["userId", "sessionId", "at"]).groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"), F.count_if(F.col("heard") < F.col("length")).alias("skipped"),
        F.avg(F.least(F.col("heard") / F.col("length"), F.lit(1.0))).alias("heard_share"),
    )


#: The pages on which listeners say what they think of a song, and what is counted for each.
FEEDBACK_PAGES = {"Thumbs Up": "likes", "Thumbs Down": "dislikes", "Add to Playlist": "playlist_adds"}


def song_feedback(log: DataFrame) -> DataFrame:
    """(song, artist, likes, dislikes, playlist_adds, listeners): feedback counts for the song last started in its session."""
    rows = log.where(known() & F.col("sessionId").isNotNull())
    # Of songs that start together the last one in the session counts; nulls are least.
    plays = rows.where(is_play()).groupBy("userId", "sessionId", "ts").agg(F.max(F.struct("itemInSession", "song", "artist")).alias("played"))
    feedback = rows.where(F.col("page").isin(*FEEDBACK_PAGES)).distinct().select("userId", "sessionId", "ts", "page")
    both = plays.unionByName(feedback, allowMissingColumns=True).withColumn("_chunk", F.floor(F.col("ts") / HOUR_MS)).withColumn("_late", F.col("page").isNotNull())
    told = sequences.last_value(both, ["userId", "sessionId"], ["ts", "_late"], "played", "_chunk", "last")
    told = told.where(F.col("page").isNotNull() & F.col("last.song").isNotNull() & F.col("last.artist").isNotNull())
    return told.groupBy("last.song", "last.artist").agg(
        *[F.count_if(F.col("page") == page).alias(name) for page, name in FEEDBACK_PAGES.items()], F.count_distinct("userId").alias("listeners")
    )
