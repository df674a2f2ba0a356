"""Reports over the activity log: users, sessions, pages and service health.

Pure functions of the landed log (and, for fact-based reports, the fact
rows). Distinct counts and sums are grouped with partial aggregation before
each shuffle; per-user ordered scans go through :mod:`cadence.operators.sequences`
so that a hot user is cut into time chunks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence import schemas
from cadence.functions import text, timefmt
from cadence.operators import sequences
from cadence.operators.star import PLAY_PAGE


def is_play():
    """True for a play event."""
    return F.col("page") == F.lit(PLAY_PAGE)


def known():
    """True for a logged-in user id."""
    return text.known_user("userId")


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per distinct record over the 18 log columns; the file it came from is ignored."""
    return log.select(*schemas.LOG_COLUMNS).distinct()


def record_hash(columns: Iterable[str]) -> Column:
    """64-bit hash of several columns that tells which of them are null."""
    return F.xxhash64(*[part for c in columns for part in (F.col(c), F.col(c).isNull())])


def narrow_records(log: DataFrame, *columns: str) -> DataFrame:
    """Some columns of each distinct record of ``log``.

    The other columns only tell records apart, so a hash stands for them: a
    fraction of the memory and of the bytes to move.
    """
    others = record_hash(c for c in log.columns if c not in columns)
    return log.select(*columns, others.alias("_others")).distinct().drop("_others")


def known_user_id():
    return F.when(known(), F.col("userId"))


def daily_active_users(log: DataFrame) -> DataFrame:
    day = timefmt.utc_day("ts").alias("day")
    return log.groupBy(day).agg(
        F.count_distinct(known_user_id()).alias("active_users"),
        F.count_distinct(F.when(known() & is_play(), F.col("userId"))).alias("listeners"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_play()).alias("plays"),
    )


def weekly_active_users(log: DataFrame) -> DataFrame:
    week = timefmt.week_monday(timefmt.utc_day("ts")).alias("week_start")
    per_user = log.groupBy(week, known_user_id().alias("userId")).agg(
        F.max(F.col("level") == F.lit("paid")).alias("_paid"),
        F.min(F.coalesce(F.col("level") == F.lit("free"), F.lit(False))).alias("_all_free"),
    )
    user = F.col("userId").isNotNull()
    return per_user.groupBy("week_start").agg(
        F.count("userId").alias("active_users"),
        F.count_if(user & F.coalesce(F.col("_paid"), F.lit(False))).alias("paid_users"),
        F.count_if(user & F.col("_all_free")).alias("free_only_users"),
    )


def paid_free_plays_daily(log: DataFrame) -> DataFrame:
    plays = log.where(is_play())
    return plays.groupBy(timefmt.utc_day("ts").alias("day"), "level").agg(
        F.count(F.lit(1)).alias("plays"),
        F.coalesce(F.sum("length"), F.lit(0.0)).cast("double").alias("seconds"),
        F.count_distinct(known_user_id()).alias("listeners"),
    )


def gender_level_crosstab(log: DataFrame) -> DataFrame:
    """Plays per gender with one column per level, as conditional counts (no pivot pass)."""
    return log.where(is_play()).groupBy("gender").agg(
        F.count_if(F.col("level") == F.lit("free")).alias("free"),
        F.count_if(F.col("level") == F.lit("paid")).alias("paid"),
        F.count(F.lit(1)).alias("total"),
    )


def session_summary(log: DataFrame) -> DataFrame:
    rows = narrow_records(log.select(*schemas.LOG_COLUMNS), "sessionId", "userId", "ts", "page", "song", "artist", "length", "level")
    play = is_play()
    pair = F.when(play & F.col("song").isNotNull() & F.col("artist").isNotNull(), F.struct("song", "artist"))
    out = rows.groupBy(F.col("sessionId").alias("session_id")).agg(
        F.min(known_user_id()).alias("user_id"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(play).alias("plays"),
        F.count_distinct(pair).alias("distinct_songs"),
        F.coalesce(F.sum(F.when(play, F.col("length"))), F.lit(0.0)).cast("double").alias("listened_s"),
        F.max(F.col("level") == F.lit("paid")).alias("_any_paid"),
    )
    return out.withColumn("duration_s", timefmt.millis_to_seconds(F.col("last_ts") - F.col("first_ts")))


def session_summary_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "session_id", "user_id", "first_ts", "last_ts", "duration_s", "events", "plays", "distinct_songs", "listened_s"
    )


def session_length_percentiles(log: DataFrame) -> DataFrame:
    """Exact percentiles (linear interpolation) of session length and plays by level.

    ``percentile`` keeps one counter per distinct value, so its memory grows
    with distinct durations, not with sessions. Only the columns that these
    figures need are moved; songs and artists would fill the tasks' memory.
    """
    rows = narrow_records(log.select(*schemas.LOG_COLUMNS), "sessionId", "ts", "page", "level")
    s = rows.groupBy("sessionId").agg(
        timefmt.millis_to_seconds(F.max("ts") - F.min("ts")).alias("duration_s"),
        F.count_if(is_play()).alias("plays"),
        F.when(F.max(F.col("level") == F.lit("paid")), F.lit("paid")).otherwise(F.lit("free")).alias("level"),
    )
    return s.groupBy("level").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.percentile("duration_s", 0.5).alias("p50_duration_s"),
        F.percentile("duration_s", 0.9).alias("p90_duration_s"),
        F.percentile("plays", 0.5).alias("p50_plays"),
        F.max("duration_s").alias("max_duration_s"),
    )


def gap_sessions(log: DataFrame, gap: int = 1_800_000) -> DataFrame:
    rows = distinct_records(log).where(known())
    numbered = sequences.gap_sessions(rows, ["userId"], "ts", gap)
    return numbered.groupBy(F.col("userId").alias("user_id"), "session_no").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_play()).alias("plays"),
        F.count_distinct("sessionId").alias("source_sessions"),
    )


def user_listening_time(log: DataFrame) -> DataFrame:
    plays = distinct_records(log).where(is_play() & known())
    return plays.groupBy(F.col("userId").alias("user_id")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum("length").cast("double").alias("seconds"),
        F.count_distinct("song").alias("distinct_songs"),
        F.count_distinct("artist").alias("distinct_artists"),
        F.count_distinct(timefmt.utc_day("ts")).alias("active_days"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def _level_rows(log: DataFrame) -> DataFrame:
    return log.where(known() & F.col("level").isNotNull())


def level_changes(log: DataFrame, chunk_ms: int = 86_400_000) -> DataFrame:
    rows = _level_rows(log).select("userId", "ts", "level").distinct()
    rows = rows.withColumn("_chunk", F.floor(F.col("ts") / F.lit(chunk_ms)))
    prev = sequences.previous_row(rows, ["userId"], ["ts", "level"], ["level"], "_chunk", "_p")
    changed = prev.where(F.col("_p").isNotNull() & (F.col("_p.level") != F.col("level")))
    kind = (
        F.when((F.col("_p.level") == "free") & (F.col("level") == "paid"), F.lit("upgrade"))
        .when((F.col("_p.level") == "paid") & (F.col("level") == "free"), F.lit("downgrade"))
        .otherwise(F.lit("other"))
    )
    return changed.select(
        F.col("userId").alias("user_id"),
        F.col("ts").alias("change_ts"),
        F.col("_p.level").alias("from_level"),
        F.col("level").alias("to_level"),
        kind.alias("kind"),
    )


def user_level_history(log: DataFrame, chunk_ms: int = 3_600_000) -> DataFrame:
    """Slowly changing users: one row per period of unchanged level."""
    moments = _level_rows(log).groupBy("userId", "ts", "level").agg(*[F.max(c).alias(c) for c in ("firstName", "lastName", "gender")])
    rows = moments.withColumn("_chunk", F.floor(F.col("ts") / F.lit(chunk_ms)))
    prev = sequences.previous_row(rows, ["userId"], ["ts", "level"], ["level"], "_chunk", "_p")
    starts = prev.withColumn(
        "_start", F.when(F.col("_p").isNull() | (F.col("_p.level") != F.col("level")), 1).otherwise(0)
    )
    numbered = sequences.running_sum(starts, ["userId"], ["ts", "level"], "_start", "_chunk", "_period")
    ordkey = F.struct("ts", "level")

    def last_filled(c: str):
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), ordkey))

    periods = numbered.groupBy("userId", "_period").agg(
        F.min("level").alias("level"),
        F.min("ts").alias("_from_ts"),
        last_filled("firstName").alias("first_name"),
        last_filled("lastName").alias("last_name"),
        last_filled("gender").alias("gender"),
    )
    nxt = Window.partitionBy("userId").orderBy("_period")
    valid_from = timefmt.start_time("_from_ts")
    out = periods.withColumn("valid_from", valid_from).withColumn(
        "valid_to", F.lead(valid_from).over(nxt)
    )
    return out.select(
        text.user_id_int("userId").alias("user_id"),
        "level",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "first_name",
        "last_name",
        "gender",
    )


def users_latest(log: DataFrame) -> DataFrame:
    """One row per user from their latest event (greatest ts, then level).

    A max over a struct is a mergeable aggregate, so a hot user is combined
    partially before the shuffle.
    """
    latest = F.max(F.struct("ts", "level", "firstName", "lastName", "gender", "location"))
    agg = log.where(known()).groupBy("userId").agg(latest.alias("_l"))
    return agg.select(
        text.user_id_int("userId").alias("user_id"),
        F.col("_l.firstName").alias("first_name"),
        F.col("_l.lastName").alias("last_name"),
        F.col("_l.gender").alias("gender"),
        F.col("_l.level").alias("level"),
        F.col("_l.location").alias("location"),
        F.col("_l.ts").alias("last_ts"),
    )


def plays_by_region(log: DataFrame) -> DataFrame:
    plays = log.where(is_play()).select(F.explode(text.region_codes("location")).alias("region"), "userId")
    return plays.groupBy("region").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct(known_user_id()).alias("listeners")
    )


def plays_by_platform(log: DataFrame) -> DataFrame:
    plays = log.where(is_play()).withColumn("platform", text.platform("userAgent"))
    return plays.groupBy("platform").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(known_user_id()).alias("listeners"),
        (F.count_if(F.col("level") == F.lit("paid")) / F.count(F.lit(1))).alias("paid_share"),
    )


def page_counts_daily(log: DataFrame) -> DataFrame:
    return log.groupBy(timefmt.utc_day("ts").alias("day"), "page").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(known_user_id()).alias("users"),
        F.count_if(~F.coalesce(F.col("auth") == F.lit("Logged In"), F.lit(False))).alias("logged_out"),
    )


def error_rate_hourly(log: DataFrame) -> DataFrame:
    hour_ms = F.col("ts") - F.col("ts") % F.lit(3_600_000)
    hour = timefmt.event_time(hour_ms).alias("hour_start")
    out = log.groupBy(hour).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") >= 400).alias("errors"),
        F.count_if((F.col("status") >= 300) & (F.col("status") <= 399)).alias("redirects"),
    )
    return out.select(
        "hour_start", "requests", "errors", (F.col("errors") / F.col("requests")).alias("error_rate"), "redirects"
    )


def new_vs_returning_daily(log: DataFrame) -> DataFrame:
    days = log.where(is_play() & known()).select("userId", timefmt.utc_day("ts").alias("day")).distinct()
    first = days.groupBy("userId").agg(F.min("day").alias("_first"))
    joined = days.join(first, "userId")
    return joined.groupBy("day").agg(
        F.count_if(F.col("day") == F.col("_first")).alias("new_users"),
        F.count_if(F.col("day") > F.col("_first")).alias("returning_users"),
    )


def weekly_retention_cohorts(log: DataFrame) -> DataFrame:
    users = log.where(known()).groupBy("userId").agg(F.min("registration").alias("_reg"))
    users = users.where(F.col("_reg").isNotNull()).select(
        "userId", timefmt.week_monday(timefmt.utc_day(F.col("_reg").cast("bigint"))).alias("cohort_week")
    )
    sizes = users.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        log.where(is_play() & known())
        .select("userId", timefmt.week_monday(timefmt.utc_day("ts")).alias("activity_week"))
        .distinct()
    )
    per = active.join(users, "userId").groupBy("cohort_week", "activity_week").agg(
        F.count(F.lit(1)).alias("active_users")
    )
    out = per.join(sizes, "cohort_week")
    return out.select(
        "cohort_week",
        "activity_week",
        (F.datediff("activity_week", "cohort_week") / F.lit(7)).cast("int").alias("weeks_after"),
        "cohort_size",
        "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"),
    )


def repeat_listens_in_session(log: DataFrame) -> DataFrame:
    plays = log.where(is_play() & F.col("song").isNotNull() & F.col("artist").isNotNull())
    out = plays.groupBy(F.col("sessionId").alias("session_id"), F.col("userId").alias("user_id"), "song", "artist").agg(
        F.count_distinct(timefmt.millis_to_seconds("ts")).alias("times"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return out.where(F.col("times") >= 2)


def play_gaps_per_user(log: DataFrame, chunk_ms: int = 3_600_000) -> DataFrame:
    """Gaps between a user's consecutive plays, summarized per user.

    The lower median is found from the per-user histogram of gap values with a
    chunked running count, so no task holds all gaps of a hot user.
    """
    plays = distinct_records(log).where(is_play() & known()).select("userId", "ts")
    plays = plays.withColumn("_chunk", F.floor(F.col("ts") / F.lit(chunk_ms)))
    prev = sequences.previous_row(plays, ["userId"], ["ts"], ["ts"], "_chunk", "_p")
    gaps = prev.where(F.col("_p").isNotNull()).select("userId", (F.col("ts") - F.col("_p.ts")).alias("gap"))
    stats = gaps.groupBy("userId").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.min("gap").alias("min_gap_ms"),
        F.max("gap").alias("max_gap_ms"),
        F.avg("gap").alias("mean_gap_ms"),
    )
    hist = gaps.groupBy("userId", "gap").agg(F.count(F.lit(1)).alias("_n"))
    hist = hist.withColumn("_chunk", F.floor(F.col("gap") / F.lit(chunk_ms)))
    cum = sequences.running_sum(hist, ["userId"], ["gap"], "_n", "_chunk", "_cum")
    target = F.ceil(F.col("gaps") / F.lit(2))
    median = (
        cum.join(stats.select("userId", "gaps"), "userId")
        .where((F.col("_cum") >= target) & (F.col("_cum") - F.col("_n") < target))
        .select("userId", F.col("gap").alias("median_gap_ms"))
    )
    return stats.join(median, "userId").select(
        F.col("userId").alias("user_id"), "gaps", "min_gap_ms", "max_gap_ms", "median_gap_ms",
        F.col("mean_gap_ms").cast("double"),
    )


def time_to_first_play(log: DataFrame) -> DataFrame:
    per = log.where(known()).groupBy("userId").agg(
        F.min("registration").alias("_reg"), F.min(F.when(is_play(), F.col("ts"))).alias("first_play_ts")
    )
    per = per.where(F.col("first_play_ts").isNotNull())
    return per.select(
        F.col("userId").alias("user_id"),
        F.col("_reg").cast("bigint").alias("registration"),
        "first_play_ts",
        ((F.col("first_play_ts") - F.col("_reg")) / F.lit(86_400_000)).cast("double").alias("days_to_first_play"),
    )


def users_without_plays(log: DataFrame) -> DataFrame:
    per = log.where(known()).groupBy("userId").agg(
        F.count(F.lit(1)).alias("events"),
        F.max(is_play()).alias("_played"),
        F.array_sort(F.collect_set("page")).alias("pages"),
        F.max("ts").alias("last_ts"),
    )
    return per.where(~F.coalesce(F.col("_played"), F.lit(False))).select(
        F.col("userId").alias("user_id"), "events", "pages", "last_ts"
    )


def late_event_report(log: DataFrame) -> DataFrame:
    file_day = F.to_date(F.regexp_extract("source_file", r"(\d{4}-\d{2}-\d{2})", 1)).alias("file_day")
    rows = log.select(file_day, "ts")
    day_start_ms = F.unix_date("file_day").cast("bigint") * F.lit(86_400_000)
    late = timefmt.utc_day("ts") < F.col("file_day")
    lateness = F.when(late, F.floor((day_start_ms - F.col("ts")) / F.lit(3_600_000)))
    return rows.groupBy("file_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(lateness).cast("bigint").alias("max_lateness_hours"),
    )
