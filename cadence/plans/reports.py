"""Report jobs over the landed log and catalog.

Each job takes the session and the folder of landed tables and returns the
report as a DataFrame. Reports "over songplays" use the fact rows exactly as
the songplays build defines them (ids are not needed, so they are not given).
Next to most jobs is a DuckDB statement computing the same report, used to
test it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import activity, behaviour, charts, star
from cadence.plans import tables
from cadence.plans.star import SONGPLAY_ROWS_SQL, SONGS_SQL
from cadence.sources import landed

# DuckDB expressions shared by the statements below.
_DAY = "CAST(make_timestamp(ts * 1000) AS DATE)"
_KNOWN = "(userId IS NOT NULL AND userId <> '')"
_PLAY = "(page = 'NextSong')"
_DISTINCT_LOG = """(SELECT DISTINCT artist, auth, firstName, gender, itemInSession, lastName, length, level,
    location, method, page, registration, sessionId, song, status, ts, userAgent, userId FROM listen_log)"""


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.listen_log(spark, data_dir)


def _fact(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    log, catalog = landed.listen_log(spark, data_dir), landed.song_catalog(spark, data_dir)
    return star.songplay_rows(log, catalog), catalog


DAILY_ACTIVE_USERS_SQL = f"""
SELECT {_DAY} AS day,
    count(DISTINCT userId) FILTER (WHERE {_KNOWN}) AS active_users,
    count(DISTINCT userId) FILTER (WHERE {_KNOWN} AND {_PLAY}) AS listeners,
    count(*) AS events,
    count(*) FILTER (WHERE {_PLAY}) AS plays
FROM listen_log GROUP BY 1
"""


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users and listeners per UTC day, with event and play counts."""
    return activity.daily_active_users(_log(spark, data_dir))


WEEKLY_ACTIVE_USERS_SQL = f"""
WITH u AS (
    SELECT CAST(date_trunc('week', {_DAY}) AS DATE) AS week_start, CASE WHEN {_KNOWN} THEN userId END AS user_id,
        bool_or(level = 'paid') AS paid, bool_and(coalesce(level = 'free', false)) AS all_free
    FROM listen_log GROUP BY 1, 2
)
SELECT week_start, count(user_id) AS active_users,
    count(*) FILTER (WHERE user_id IS NOT NULL AND coalesce(paid, false)) AS paid_users,
    count(*) FILTER (WHERE user_id IS NOT NULL AND all_free) AS free_only_users
FROM u GROUP BY 1
"""


def weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users per ISO week, split into paid and free-only users."""
    return activity.weekly_active_users(_log(spark, data_dir))


PAID_FREE_PLAYS_DAILY_SQL = f"""
SELECT {_DAY} AS day, level, count(*) AS plays, CAST(coalesce(sum(length), 0) AS DOUBLE) AS seconds,
    count(DISTINCT userId) FILTER (WHERE {_KNOWN}) AS listeners
FROM listen_log WHERE {_PLAY} GROUP BY 1, 2
"""


def paid_free_plays_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily plays and listening seconds per subscription level."""
    return activity.paid_free_plays_daily(_log(spark, data_dir))


GENDER_LEVEL_CROSSTAB_SQL = f"""
SELECT gender, count(*) FILTER (WHERE level = 'free') AS free, count(*) FILTER (WHERE level = 'paid') AS paid,
    count(*) AS total
FROM listen_log WHERE {_PLAY} GROUP BY 1
"""


def gender_level_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per gender with one column per subscription level."""
    return activity.gender_level_crosstab(_log(spark, data_dir))


SESSION_SUMMARY_SQL = f"""
SELECT CAST(sessionId AS BIGINT) AS session_id, min(userId) FILTER (WHERE {_KNOWN}) AS user_id,
    min(ts) AS first_ts, max(ts) AS last_ts, CAST((max(ts) - min(ts)) // 1000 AS BIGINT) AS duration_s,
    count(*) AS events, count(*) FILTER (WHERE {_PLAY}) AS plays,
    count(DISTINCT (song, artist)) FILTER (WHERE {_PLAY} AND song IS NOT NULL AND artist IS NOT NULL) AS distinct_songs,
    CAST(coalesce(sum(length) FILTER (WHERE {_PLAY}), 0) AS DOUBLE) AS listened_s
FROM {_DISTINCT_LOG} d GROUP BY sessionId
"""


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session: user, first and last event, length, events, plays and songs."""
    return activity.session_summary_columns(activity.session_summary(_log(spark, data_dir)))


SESSION_LENGTH_PERCENTILES_SQL = f"""
WITH s AS (
    SELECT sessionId, CAST((max(ts) - min(ts)) // 1000 AS BIGINT) AS duration_s,
        count(*) FILTER (WHERE {_PLAY}) AS plays,
        CASE WHEN bool_or(coalesce(level = 'paid', false)) THEN 'paid' ELSE 'free' END AS level
    FROM {_DISTINCT_LOG} d GROUP BY sessionId
)
SELECT level, count(*) AS sessions, quantile_cont(duration_s, 0.5) AS p50_duration_s,
    quantile_cont(duration_s, 0.9) AS p90_duration_s, CAST(quantile_cont(plays, 0.5) AS DOUBLE) AS p50_plays,
    max(duration_s) AS max_duration_s
FROM s GROUP BY level
"""


def session_length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact percentiles of session duration and plays per session, by level."""
    return activity.session_length_percentiles(_log(spark, data_dir))


GAP_SESSIONS_SQL = f"""
WITH r AS (SELECT * FROM {_DISTINCT_LOG} d WHERE {_KNOWN}),
g AS (SELECT *, lag(ts) OVER (PARTITION BY userId ORDER BY ts) AS prev_ts FROM r),
n AS (SELECT *, sum(CASE WHEN prev_ts IS NULL OR ts - prev_ts >= 1800000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY userId ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn FROM g)
SELECT userId AS user_id, CAST(sn AS INTEGER) AS session_no, min(ts) AS start_ts, max(ts) AS end_ts,
    count(*) AS events, count(*) FILTER (WHERE {_PLAY}) AS plays, count(DISTINCT sessionId) AS source_sessions
FROM n GROUP BY 1, 2
"""


def gap_sessions(spark: SparkSession, data_dir: str, gap: int = 1_800_000) -> DataFrame:
    """Sessions re-derived per user: a new one starts after ``gap`` ms without events."""
    return activity.gap_sessions(_log(spark, data_dir), gap)


USER_LISTENING_TIME_SQL = f"""
SELECT userId AS user_id, count(*) AS plays, CAST(sum(length) AS DOUBLE) AS seconds,
    count(DISTINCT song) AS distinct_songs, count(DISTINCT artist) AS distinct_artists,
    count(DISTINCT {_DAY}) AS active_days, min(ts) AS first_ts, max(ts) AS last_ts
FROM {_DISTINCT_LOG} d WHERE {_PLAY} AND {_KNOWN} GROUP BY 1
"""


def user_listening_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total listening per user: plays, seconds, distinct songs and artists, active days."""
    return activity.user_listening_time(_log(spark, data_dir))


LEVEL_CHANGES_SQL = f"""
WITH r AS (SELECT DISTINCT userId, ts, level FROM listen_log WHERE {_KNOWN} AND level IS NOT NULL),
p AS (SELECT *, lag(level) OVER (PARTITION BY userId ORDER BY ts, level) AS from_level FROM r)
SELECT userId AS user_id, ts AS change_ts, from_level, level AS to_level,
    CASE WHEN from_level = 'free' AND level = 'paid' THEN 'upgrade'
         WHEN from_level = 'paid' AND level = 'free' THEN 'downgrade' ELSE 'other' END AS kind
FROM p WHERE from_level IS NOT NULL AND from_level <> level
"""


def level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every upgrade and downgrade of a user's subscription level."""
    return activity.level_changes(_log(spark, data_dir))


def user_level_history(spark: SparkSession, data_dir: str, database: str = tables.DEFAULT_DATABASE) -> DataFrame:
    """Store one row per period in which a user kept the same level (a slowly changing dimension), replacing the table."""
    tables.replace_rows(activity.user_level_history(_log(spark, data_dir)), database, "user_level_history")
    return tables.read_table(spark, database, "user_level_history")


USERS_LATEST_SQL = f"""
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts DESC, level DESC NULLS LAST,
        firstName DESC NULLS LAST, lastName DESC NULLS LAST, gender DESC NULLS LAST, location DESC NULLS LAST) AS rn
    FROM listen_log WHERE {_KNOWN}
)
SELECT TRY_CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
    location, ts AS last_ts
FROM r WHERE rn = 1
"""


def users_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly one row per user, from the user's latest event."""
    return activity.users_latest(_log(spark, data_dir))


PLAYS_BY_REGION_SQL = f"""
WITH p AS (
    SELECT userId, CASE WHEN location IS NOT NULL AND strpos(location, ',') > 0
        THEN list_distinct(string_split(trim(split_part(location, ',', -1)), '-'))
        ELSE [NULL::VARCHAR] END AS codes
    FROM listen_log WHERE {_PLAY}
)
SELECT region, count(*) AS plays, count(DISTINCT userId) FILTER (WHERE {_KNOWN}) AS listeners
FROM (SELECT userId, unnest(codes) AS region FROM p) x GROUP BY 1
"""


def plays_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners per region code of the location text."""
    return activity.plays_by_region(_log(spark, data_dir))


PLAYS_BY_PLATFORM_SQL = f"""
WITH p AS (
    SELECT userId, level, CASE WHEN strpos(userAgent, '(') > 0
        THEN trim(regexp_extract(userAgent, '\\(([^;)]*)', 1)) END AS platform
    FROM listen_log WHERE {_PLAY}
)
SELECT platform, count(*) AS plays, count(DISTINCT userId) FILTER (WHERE {_KNOWN}) AS listeners,
    count(*) FILTER (WHERE level = 'paid') / count(*) AS paid_share
FROM p GROUP BY 1
"""


def plays_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, listeners and paid share per device platform of the user agent."""
    return activity.plays_by_platform(_log(spark, data_dir))


PAGE_COUNTS_DAILY_SQL = f"""
SELECT {_DAY} AS day, page, count(*) AS events, count(DISTINCT userId) FILTER (WHERE {_KNOWN}) AS users,
    count(*) FILTER (WHERE NOT coalesce(auth = 'Logged In', false)) AS logged_out
FROM listen_log GROUP BY 1, 2
"""


def page_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily events per page type: the activity funnel."""
    return activity.page_counts_daily(_log(spark, data_dir))


ERROR_RATE_HOURLY_SQL = """
SELECT make_timestamp((ts - ts % 3600000) * 1000) AS hour_start, count(*) AS requests,
    count(*) FILTER (WHERE status >= 400) AS errors,
    count(*) FILTER (WHERE status >= 400) / count(*) AS error_rate,
    count(*) FILTER (WHERE status BETWEEN 300 AND 399) AS redirects
FROM listen_log GROUP BY 1
"""


def error_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of requests per UTC hour that ended in an error status."""
    return activity.error_rate_hourly(_log(spark, data_dir))


NEW_VS_RETURNING_DAILY_SQL = f"""
WITH d AS (SELECT DISTINCT userId, {_DAY} AS day FROM listen_log WHERE {_PLAY} AND {_KNOWN}),
f AS (SELECT userId, min(day) AS first_day FROM d GROUP BY 1)
SELECT day, count(*) FILTER (WHERE day = first_day) AS new_users,
    count(*) FILTER (WHERE day > first_day) AS returning_users
FROM d JOIN f USING (userId) GROUP BY 1
"""


def new_vs_returning_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, first-time and returning listeners."""
    return activity.new_vs_returning_daily(_log(spark, data_dir))


WEEKLY_RETENTION_COHORTS_SQL = f"""
WITH u AS (
    SELECT userId, CAST(date_trunc('week', CAST(make_timestamp(CAST(min(registration) AS BIGINT) * 1000) AS DATE)) AS DATE) AS cohort_week
    FROM listen_log WHERE {_KNOWN} GROUP BY 1 HAVING min(registration) IS NOT NULL
),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM u GROUP BY 1),
a AS (SELECT DISTINCT userId, CAST(date_trunc('week', {_DAY}) AS DATE) AS activity_week FROM listen_log WHERE {_PLAY} AND {_KNOWN}),
c AS (SELECT cohort_week, activity_week, count(*) AS active_users FROM a JOIN u USING (userId) GROUP BY 1, 2)
SELECT cohort_week, activity_week, CAST((activity_week - cohort_week) // 7 AS INTEGER) AS weeks_after, cohort_size,
    active_users, active_users / cohort_size AS retention
FROM c JOIN s USING (cohort_week)
"""


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users registered in a week, how many played in each ISO week."""
    return activity.weekly_retention_cohorts(_log(spark, data_dir))


REPEAT_LISTENS_IN_SESSION_SQL = f"""
SELECT sessionId AS session_id, userId AS user_id, song, artist, count(DISTINCT ts // 1000) AS times,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM listen_log WHERE {_PLAY} AND song IS NOT NULL AND artist IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT ts // 1000) >= 2
"""


def repeat_listens_in_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs a user played more than once within the same session."""
    return activity.repeat_listens_in_session(_log(spark, data_dir))


PLAY_GAPS_PER_USER_SQL = f"""
WITH p AS (SELECT userId, ts FROM {_DISTINCT_LOG} d WHERE {_PLAY} AND {_KNOWN}),
g AS (SELECT userId, ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts) AS gap FROM p),
o AS (SELECT userId, gap, row_number() OVER (PARTITION BY userId ORDER BY gap) AS rn,
        count(*) OVER (PARTITION BY userId) AS n FROM g WHERE gap IS NOT NULL)
SELECT userId AS user_id, count(*) AS gaps, min(gap) AS min_gap_ms, max(gap) AS max_gap_ms,
    max(gap) FILTER (WHERE rn = CAST(ceil(n / 2) AS BIGINT)) AS median_gap_ms, avg(gap) AS mean_gap_ms
FROM o GROUP BY 1
"""


def play_gaps_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of the time between a user's consecutive plays."""
    return activity.play_gaps_per_user(_log(spark, data_dir))


TIME_TO_FIRST_PLAY_SQL = f"""
SELECT userId AS user_id, CAST(trunc(min(registration)) AS BIGINT) AS registration,
    min(ts) FILTER (WHERE {_PLAY}) AS first_play_ts,
    (min(ts) FILTER (WHERE {_PLAY}) - min(registration)) / 86400000 AS days_to_first_play
FROM listen_log WHERE {_KNOWN} GROUP BY 1 HAVING count(*) FILTER (WHERE {_PLAY}) > 0
"""


def time_to_first_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time from registration to first play, per user."""
    return activity.time_to_first_play(_log(spark, data_dir))


USERS_WITHOUT_PLAYS_SQL = f"""
SELECT userId AS user_id, count(*) AS events, list_sort(list_distinct(list(page))) AS pages, max(ts) AS last_ts
FROM listen_log WHERE {_KNOWN} GROUP BY 1 HAVING count(*) FILTER (WHERE {_PLAY}) = 0
"""


def users_without_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged-in users who used the service but never played a song."""
    return activity.users_without_plays(_log(spark, data_dir))


LATE_EVENT_REPORT_SQL = f"""
WITH r AS (SELECT CAST(regexp_extract(source_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) AS file_day, ts FROM listen_log)
SELECT file_day, count(*) AS rows, count(*) FILTER (WHERE {_DAY} < file_day) AS late_rows,
    CAST(max(floor((epoch_ms(CAST(file_day AS TIMESTAMP)) - ts) / 3600000)) FILTER (WHERE {_DAY} < file_day) AS BIGINT) AS max_lateness_hours
FROM r GROUP BY 1
"""


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records filed under a day later than their own timestamp, per file day."""
    return activity.late_event_report(_log(spark, data_dir))


PLAYS_BY_HOUR_AND_WEEKDAY_SQL = f"""
WITH sp AS ({SONGPLAY_ROWS_SQL})
SELECT CAST(dayofweek(start_time) AS INTEGER) AS weekday, CAST(hour(start_time) AS INTEGER) AS hour,
    count(*) AS plays, count(DISTINCT user_id) AS users, count(*) / (SELECT count(*) FROM sp) AS share
FROM sp GROUP BY 1, 2
"""


def plays_by_hour_and_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songplays per weekday and hour of day, with distinct users and share."""
    fact, _ = _fact(spark, data_dir)
    return charts.plays_by_hour_and_weekday(fact)


TOP_SONGS_SQL = f"""
WITH sp AS ({SONGPLAY_ROWS_SQL}),
c AS (SELECT song_id, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM sp GROUP BY 1),
r AS (SELECT *, CAST(rank() OVER (ORDER BY plays DESC) AS INTEGER) AS rank FROM c)
SELECT rank, song_id, (SELECT min(title) FROM song_catalog s WHERE s.song_id = r.song_id) AS title, plays, listeners
FROM r WHERE rank <= 10
"""


def top_songs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most played songs (ties share a rank)."""
    fact, catalog = _fact(spark, data_dir)
    return charts.top_songs(fact, catalog, k)


TOP_ARTISTS_SQL = f"""
WITH sp AS ({SONGPLAY_ROWS_SQL}),
c AS (SELECT artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners, count(DISTINCT song_id) AS songs
      FROM sp GROUP BY 1),
r AS (SELECT *, CAST(rank() OVER (ORDER BY plays DESC) AS INTEGER) AS rank FROM c)
SELECT rank, artist_id, (SELECT min(artist_name) FROM song_catalog s WHERE s.artist_id = r.artist_id) AS name,
    plays, listeners, songs
FROM r WHERE rank <= 10
"""


def top_artists(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most played artists, with listeners and songs played."""
    fact, catalog = _fact(spark, data_dir)
    return charts.top_artists(fact, catalog, k)


TOP_SONGS_PER_WEEK_SQL = f"""
WITH sp AS ({SONGPLAY_ROWS_SQL}),
c AS (SELECT CAST(date_trunc('week', CAST(start_time AS DATE)) AS DATE) AS week_start, song_id, count(*) AS plays
      FROM sp GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY week_start ORDER BY plays DESC) AS INTEGER) AS rank FROM c)
SELECT a.week_start, a.rank, a.song_id, a.plays, b.rank AS prev_rank
FROM r a LEFT JOIN r b ON b.song_id = a.song_id AND b.week_start = a.week_start - 7 AND b.rank <= 5
WHERE a.rank <= 5
"""


def top_songs_per_week(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Weekly chart of the k most played songs, with last week's rank."""
    fact, _ = _fact(spark, data_dir)
    return charts.top_songs_per_week(fact, k)


PLAYS_ROLLUP_YEAR_MONTH_LEVEL_SQL = f"""
WITH sp AS ({SONGPLAY_ROWS_SQL})
SELECT CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month, level,
    CAST(grouping(year(start_time), month(start_time), level) AS INTEGER) AS grouping_id,
    count(*) AS plays, count(DISTINCT user_id) AS users
FROM sp GROUP BY ROLLUP (year(start_time), month(start_time), level)
"""


def plays_rollup_year_month_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songplay totals rolled up over year, month and level."""
    fact, _ = _fact(spark, data_dir)
    return charts.plays_rollup_year_month_level(fact)


CUMULATIVE_SONG_PLAYS_SQL = f"""
WITH sp AS ({SONGPLAY_ROWS_SQL}),
d AS (SELECT song_id, CAST(start_time AS DATE) AS day, count(*) AS plays FROM sp GROUP BY 1, 2)
SELECT song_id, day, plays,
    CAST(sum(plays) OVER (PARTITION BY song_id ORDER BY day) AS BIGINT) AS cumulative_plays,
    CAST(row_number() OVER (PARTITION BY song_id ORDER BY day) AS INTEGER) AS day_rank
FROM d
"""


def cumulative_song_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of daily plays per song."""
    fact, _ = _fact(spark, data_dir)
    return charts.cumulative_song_plays(fact)


PLAYS_BY_RELEASE_DECADE_SQL = f"""
WITH sp AS ({SONGPLAY_ROWS_SQL}),
y AS (SELECT song_id, max(year) AS year FROM ({SONGS_SQL}) s GROUP BY 1)
SELECT CAST(CASE WHEN y.year > 0 THEN y.year // 10 * 10 END AS INTEGER) AS decade, count(*) AS plays,
    count(DISTINCT sp.song_id) AS songs
FROM sp LEFT JOIN y ON sp.song_id = y.song_id GROUP BY 1
"""


def plays_by_release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songplays per release decade; unknown years form their own row."""
    fact, catalog = _fact(spark, data_dir)
    return charts.plays_by_release_decade(fact, catalog)


SONGS_NEVER_PLAYED_SQL = f"""
WITH sp AS ({SONGPLAY_ROWS_SQL})
SELECT song_id, min(title) AS title, min(artist_id) AS artist_id, max(year) AS year
FROM song_catalog WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM sp WHERE song_id IS NOT NULL)
GROUP BY 1
"""


def songs_never_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog songs that no songplay refers to."""
    fact, catalog = _fact(spark, data_dir)
    return charts.songs_never_played(fact, catalog)


_UNMATCHED = f"""(SELECT * FROM listen_log e WHERE {_PLAY} AND NOT EXISTS (
    SELECT 1 FROM song_catalog s WHERE s.title = e.song AND s.artist_name = e.artist))"""

UNMATCHED_PLAYS_REPORT_SQL = f"""
SELECT song, artist, count(*) AS plays, count(DISTINCT userId) FILTER (WHERE {_KNOWN}) AS users,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM {_UNMATCHED} u GROUP BY 1, 2
"""


def unmatched_plays_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played songs with no exact catalog match, with play counts."""
    log, catalog = landed.listen_log(spark, data_dir), landed.song_catalog(spark, data_dir)
    return charts.unmatched_plays_report(log, catalog)


_NORM = "lower(regexp_replace({0}, '^\\s+|\\s+$', '', 'g'))"

CASE_INSENSITIVE_MATCH_CANDIDATES_SQL = f"""
WITH u AS (SELECT song, artist, count(*) AS plays FROM {_UNMATCHED} u
           WHERE song IS NOT NULL AND artist IS NOT NULL GROUP BY 1, 2),
s AS (SELECT DISTINCT {_NORM.format('title')} AS ns, {_NORM.format('artist_name')} AS na, song_id
      FROM song_catalog WHERE title IS NOT NULL AND artist_name IS NOT NULL)
SELECT u.song, u.artist, s.song_id, u.plays FROM u
JOIN s ON s.ns = {_NORM.format('u.song')} AND s.na = {_NORM.format('u.artist')}
"""


def case_insensitive_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched plays that match a catalog song once case and outer blanks are ignored."""
    log, catalog = landed.listen_log(spark, data_dir), landed.song_catalog(spark, data_dir)
    return charts.case_insensitive_match_candidates(log, catalog)


CATALOG_TITLE_COLLISIONS_SQL = """
SELECT title, artist_name, list_sort(list_distinct(list(song_id))) AS song_ids, count(DISTINCT song_id) AS n_ids
FROM song_catalog WHERE title IS NOT NULL AND artist_name IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT song_id) >= 2
"""


def catalog_title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and artist pairs held by several song ids."""
    return charts.catalog_title_collisions(landed.song_catalog(spark, data_dir))


ARTIST_NAME_CONFLICTS_SQL = """
WITH a AS (
    SELECT artist_id, list_sort(list_distinct(list(artist_name) FILTER (WHERE artist_name IS NOT NULL))) AS names,
        count(DISTINCT artist_name) + max(CASE WHEN artist_name IS NULL THEN 1 ELSE 0 END) AS n_names,
        count(DISTINCT artist_location) + max(CASE WHEN artist_location IS NULL THEN 1 ELSE 0 END) AS n_locations,
        count(DISTINCT artist_latitude) + max(CASE WHEN artist_latitude IS NULL THEN 1 ELSE 0 END) AS n_lat,
        count(DISTINCT artist_longitude) + max(CASE WHEN artist_longitude IS NULL THEN 1 ELSE 0 END) AS n_lon
    FROM song_catalog GROUP BY 1
)
SELECT artist_id, coalesce(names, []) AS names, CAST(n_names AS BIGINT) AS n_names,
    CAST(n_locations AS BIGINT) AS n_locations
FROM a WHERE n_names >= 2 OR n_locations >= 2 OR n_lat >= 2 OR n_lon >= 2
"""


def artist_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist ids recorded with several names, locations or coordinates."""
    return charts.artist_name_conflicts(landed.song_catalog(spark, data_dir))


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, empty strings, distinct values, extremes and longest text of every landed column."""
    from cadence.operators.profile import column_profile

    log = column_profile(landed.listen_log(spark, data_dir), "listen_log")
    songs = column_profile(landed.song_catalog(spark, data_dir), "song_catalog")
    return log.unionByName(songs)


def approx_distinct_listeners_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct listeners per day and song, from mergeable sketches."""
    from cadence.operators import sketches

    return sketches.approx_distinct_listeners_daily(_log(spark, data_dir))


def approx_song_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of played song length by level."""
    from cadence.operators import sketches

    return sketches.approx_song_length_quantiles(_log(spark, data_dir))


def approx_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs with at least 0.1% of all plays, from bounded-memory summaries."""
    from cadence.operators import sketches

    return sketches.approx_top_songs(_log(spark, data_dir))


def stratified_sample_by_level(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A reproducible sample of plays: 1% of free plays, 10% of paid plays."""
    from cadence.operators import sketches

    return sketches.stratified_sample_by_level(_log(spark, data_dir), seed=seed)


USER_LEVEL_HISTORY_SQL = f"""
WITH r AS (SELECT * FROM listen_log WHERE {_KNOWN} AND level IS NOT NULL),
p AS (SELECT *, lag(level) OVER (PARTITION BY userId ORDER BY ts, level) AS prev FROM r),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR prev <> level THEN 1 ELSE 0 END)
        OVER (PARTITION BY userId ORDER BY ts, level ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period FROM p),
g AS (
    SELECT userId, period, min(level) AS level, min(ts) AS from_ts,
        arg_max(firstName, (ts, level)) FILTER (WHERE firstName IS NOT NULL) AS first_name,
        arg_max(lastName, (ts, level)) FILTER (WHERE lastName IS NOT NULL) AS last_name,
        arg_max(gender, (ts, level)) FILTER (WHERE gender IS NOT NULL) AS gender
    FROM s GROUP BY 1, 2
)
SELECT TRY_CAST(userId AS INTEGER) AS user_id, level, make_timestamp((from_ts // 1000) * 1000000) AS valid_from,
    lead(make_timestamp((from_ts // 1000) * 1000000)) OVER (PARTITION BY userId ORDER BY period) AS valid_to,
    lead(period) OVER (PARTITION BY userId ORDER BY period) IS NULL AS is_current,
    first_name, last_name, gender
FROM g
"""

_PROFILE_COLS = {
    "listen_log": [("artist", "s"), ("auth", "s"), ("firstName", "s"), ("gender", "s"), ("itemInSession", "n"),
                   ("lastName", "s"), ("length", "d"), ("level", "s"), ("location", "s"), ("method", "s"),
                   ("page", "s"), ("registration", "d"), ("sessionId", "n"), ("song", "s"), ("status", "n"),
                   ("ts", "n"), ("userAgent", "s"), ("userId", "s"), ("source_file", "s")],
    "song_catalog": [("num_songs", "n"), ("artist_id", "s"), ("artist_latitude", "d"), ("artist_longitude", "d"),
                     ("artist_location", "s"), ("artist_name", "s"), ("song_id", "s"), ("title", "s"),
                     ("duration", "d"), ("year", "n"), ("source_file", "s")],
}


def _profile_sql() -> str:
    parts = []
    for table, cols in _PROFILE_COLS.items():
        for name, kind in cols:
            c = f'"{name}"'
            empties = f"count(*) FILTER (WHERE {c} = '')" if kind == "s" else "0"
            nbytes = f"CAST(max(octet_length(encode({c}))) AS BIGINT)" if kind == "s" else "CAST(NULL AS BIGINT)"
            parts.append(
                f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, CAST({empties} AS BIGINT) AS empties, "
                f"count(DISTINCT {c}) AS distinct_values, CAST(min({c}) AS VARCHAR) AS min_value, "
                f"CAST(max({c}) AS VARCHAR) AS max_value, {nbytes} AS max_bytes FROM {table}"
            )
    return "\nUNION ALL ".join(parts)


# DuckDB statement: the column profile of the landed log and catalog.
STAGING_COLUMN_PROFILE_SQL = _profile_sql()


_WORDS = "list_distinct(list_filter(string_split_regex(lower({0}), '[ \\t\\r\\n]+'), lambda w: w <> ''))"

SIMILAR_SONG_MATCHES_SQL = f"""
WITH u AS (SELECT song, artist, count(*) AS plays, {_WORDS.format("song || ' ' || artist")} AS w FROM {_UNMATCHED} u
           WHERE song IS NOT NULL AND artist IS NOT NULL GROUP BY 1, 2),
s AS (SELECT {_WORDS.format("title || ' ' || artist_name")} AS w, min(song_id) AS song_id FROM song_catalog
      WHERE title IS NOT NULL AND artist_name IS NOT NULL GROUP BY 1),
p AS (SELECT song, artist, song_id, plays, len(list_intersect(u.w, s.w)) AS c, len(u.w) + len(s.w) AS n FROM u, s),
q AS (SELECT song, artist, song_id, c / (n - c) AS similarity, plays FROM p WHERE c > 0 AND c / (n - c) >= 0.6)
SELECT * FROM q QUALIFY row_number() OVER (PARTITION BY song, artist ORDER BY similarity DESC, song_id) = 1
"""


def similar_song_matches(spark: SparkSession, data_dir: str, threshold: float = 0.6) -> DataFrame:
    """The most similar catalog song of each played song without an exact match, such as one with a featured artist."""
    return charts.similar_song_matches(_log(spark, data_dir), landed.song_catalog(spark, data_dir), threshold)


CONCURRENT_STREAMS_SQL = f"""
WITH p AS (SELECT userId, sessionId, ts, max(CAST(round(length) AS BIGINT)) AS seconds FROM listen_log
           WHERE {_PLAY} AND {_KNOWN} AND sessionId IS NOT NULL AND length IS NOT NULL GROUP BY ALL),
i AS (SELECT userId, ts AS a, least(ts + 1000 * seconds, coalesce(lead(ts) OVER (PARTITION BY userId, sessionId ORDER BY ts), 9e18::BIGINT)) AS b FROM p),
e AS (SELECT userId, t, sum(d) AS d FROM (SELECT userId, a AS t, 1 AS d FROM i WHERE a < b UNION ALL SELECT userId, b, -1 FROM i WHERE a < b) GROUP BY ALL),
n AS (SELECT userId, t, sum(d) OVER w AS n, lead(t) OVER w - t AS ms FROM e WINDOW w AS (PARTITION BY userId ORDER BY t))
SELECT userId AS user_id, CAST(max(n) AS BIGINT) AS max_streams, CAST(sum(ms) FILTER (WHERE n >= 2) AS BIGINT) AS overlap_ms,
    min(t) FILTER (WHERE n >= 2) AS first_overlap_ts
FROM n GROUP BY 1 HAVING max(n) >= 2
"""


def concurrent_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that play songs in several sessions at once, a sign of a shared account."""
    return behaviour.concurrent_streams(_log(spark, data_dir))


#: From an advert to a subscription.
UPGRADE_PAGES = ("Roll Advert", "Upgrade", "Submit Upgrade")

UPGRADE_FUNNEL_SQL = f"""
WITH v AS (SELECT userId AS u, page, ts FROM listen_log WHERE {_KNOWN}),
a AS (SELECT u, min(ts) AS t FROM v WHERE page = 'Roll Advert' GROUP BY 1),
b AS (SELECT u, min(ts) AS t, any_value(a.t) AS since FROM v JOIN a USING (u) WHERE page = 'Upgrade' AND ts > a.t GROUP BY 1),
c AS (SELECT u, min(ts) AS t, any_value(b.t) AS since FROM v JOIN b USING (u) WHERE page = 'Submit Upgrade' AND ts > b.t GROUP BY 1)
SELECT 1 AS stage, 'Roll Advert' AS page, count(*) AS users, CASE WHEN count(*) > 0 THEN 1.0 END AS share, CAST(NULL AS DOUBLE) AS mean_hours FROM a
UNION ALL SELECT 2, 'Upgrade', count(*), count(*) / nullif((SELECT count(*) FROM a), 0), avg((t - since) / 3600000) FROM b
UNION ALL SELECT 3, 'Submit Upgrade', count(*), count(*) / nullif((SELECT count(*) FROM a), 0), avg((t - since) / 3600000) FROM c
"""


def upgrade_funnel(spark: SparkSession, data_dir: str, pages: tuple[str, ...] = UPGRADE_PAGES) -> DataFrame:
    """How many users go on from an advert to buying a subscription, and how long they take."""
    return behaviour.funnel(_log(spark, data_dir), pages)


SONG_SKIP_RATES_SQL = f"""
WITH s AS (SELECT userId, sessionId, ts // 1000 AS t, song, artist, length FROM listen_log WHERE {_PLAY} AND {_KNOWN} AND sessionId IS NOT NULL),
m AS (SELECT userId, sessionId, t, lead(t) OVER (PARTITION BY userId, sessionId ORDER BY t) - t AS heard FROM (SELECT DISTINCT userId, sessionId, t FROM s)),
p AS (SELECT userId, sessionId, t, song, artist, max(length) AS length FROM s
      WHERE song IS NOT NULL AND artist IS NOT NULL AND length > 0 AND isfinite(length) GROUP BY ALL)
SELECT song, artist, count(*) AS plays, count(*) FILTER (WHERE heard < length) AS skipped, avg(least(heard / length, 1)) AS heard_share
FROM p JOIN m USING (userId, sessionId, t) WHERE heard IS NOT NULL GROUP BY 1, 2
"""


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often listeners skip each song, and how much of it they hear."""
    return behaviour.song_skip_rates(_log(spark, data_dir))


SONG_FEEDBACK_SQL = f"""
WITH p AS (SELECT userId, sessionId, ts, song, artist FROM listen_log WHERE {_PLAY} AND {_KNOWN} AND sessionId IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY userId, sessionId, ts ORDER BY itemInSession DESC NULLS LAST, song DESC NULLS LAST, artist DESC NULLS LAST) = 1),
f AS (SELECT DISTINCT * FROM listen_log WHERE page IN ('Thumbs Up', 'Thumbs Down', 'Add to Playlist') AND {_KNOWN} AND sessionId IS NOT NULL),
j AS (SELECT f.userId AS u, f.page, p.song, p.artist FROM f ASOF JOIN p ON f.userId = p.userId AND f.sessionId = p.sessionId AND f.ts >= p.ts)
SELECT song, artist, count(*) FILTER (WHERE page = 'Thumbs Up') AS likes, count(*) FILTER (WHERE page = 'Thumbs Down') AS dislikes,
    count(*) FILTER (WHERE page = 'Add to Playlist') AS playlist_adds, count(DISTINCT u) AS listeners
FROM j WHERE song IS NOT NULL AND artist IS NOT NULL GROUP BY 1, 2
"""


def song_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which songs listeners like, dislike or add to playlists."""
    return behaviour.song_feedback(_log(spark, data_dir))


ARTIST_PAYOUT_SHARES_SQL = f"""
WITH p AS (SELECT DISTINCT start_time, user_id, session_id, artist_id FROM ({SONGPLAY_ROWS_SQL}) f WHERE level = 'paid' AND user_id IS NOT NULL),
o AS (SELECT CAST(date_trunc('month', start_time) AS DATE) AS month, user_id, artist_id, count(*) AS n FROM p GROUP BY ALL),
w AS (SELECT *, sum(n) OVER (PARTITION BY month, user_id) AS un, sum(n) OVER (PARTITION BY month) AS mn FROM o),
m AS (SELECT month, count(DISTINCT user_id) AS users FROM o GROUP BY 1)
SELECT month, artist_id, CAST(sum(n) AS BIGINT) AS plays, count(*) AS listeners, sum(n) / any_value(mn) AS pool_share, sum(n / un) / any_value(users) AS user_share
FROM w JOIN m USING (month) GROUP BY 1, 2
"""


def artist_payout_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's subscription income split among artists by all paid plays, and by each subscriber's own."""
    return charts.artist_payout_shares(_fact(spark, data_dir)[0])
