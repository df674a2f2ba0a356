"""Each report and builder against a DuckDB statement over the same tables."""

from __future__ import annotations

import pytest

from cadence.plans import reports, star
from tests import oracle

CASES = [
    (star.assign_songplay_ids, star.SONGPLAYS_SQL),
    (star.build_songplays, star.SONGPLAYS_SQL),
    (star.build_users, star.USERS_SQL),
    (star.build_songs, star.SONGS_SQL),
    (star.build_artists, star.ARTISTS_SQL),
    (star.build_time, star.TIME_SQL),
    (star.star_row_counts, star.STAR_ROW_COUNTS_SQL),
    (star.duplicate_key_report, star.DUPLICATE_KEYS_SQL),
    (star.orphan_key_report, star.ORPHAN_KEYS_SQL),
    (star.not_null_violations, star.NOT_NULL_VIOLATIONS_SQL),
    (star.plays_with_dimensions, star.PLAYS_WITH_DIMENSIONS_SQL),
    (reports.daily_active_users, reports.DAILY_ACTIVE_USERS_SQL),
    (reports.weekly_active_users, reports.WEEKLY_ACTIVE_USERS_SQL),
    (reports.paid_free_plays_daily, reports.PAID_FREE_PLAYS_DAILY_SQL),
    (reports.gender_level_crosstab, reports.GENDER_LEVEL_CROSSTAB_SQL),
    (reports.session_summary, reports.SESSION_SUMMARY_SQL),
    (reports.session_length_percentiles, reports.SESSION_LENGTH_PERCENTILES_SQL),
    (reports.gap_sessions, reports.GAP_SESSIONS_SQL),
    (reports.user_listening_time, reports.USER_LISTENING_TIME_SQL),
    (reports.level_changes, reports.LEVEL_CHANGES_SQL),
    (reports.user_level_history, reports.USER_LEVEL_HISTORY_SQL),
    (reports.users_latest, reports.USERS_LATEST_SQL),
    (reports.plays_by_region, reports.PLAYS_BY_REGION_SQL),
    (reports.plays_by_platform, reports.PLAYS_BY_PLATFORM_SQL),
    (reports.page_counts_daily, reports.PAGE_COUNTS_DAILY_SQL),
    (reports.error_rate_hourly, reports.ERROR_RATE_HOURLY_SQL),
    (reports.new_vs_returning_daily, reports.NEW_VS_RETURNING_DAILY_SQL),
    (reports.weekly_retention_cohorts, reports.WEEKLY_RETENTION_COHORTS_SQL),
    (reports.repeat_listens_in_session, reports.REPEAT_LISTENS_IN_SESSION_SQL),
    (reports.play_gaps_per_user, reports.PLAY_GAPS_PER_USER_SQL),
    (reports.time_to_first_play, reports.TIME_TO_FIRST_PLAY_SQL),
    (reports.users_without_plays, reports.USERS_WITHOUT_PLAYS_SQL),
    (reports.late_event_report, reports.LATE_EVENT_REPORT_SQL),
    (reports.plays_by_hour_and_weekday, reports.PLAYS_BY_HOUR_AND_WEEKDAY_SQL),
    (reports.top_songs, reports.TOP_SONGS_SQL),
    (reports.top_artists, reports.TOP_ARTISTS_SQL),
    (reports.top_songs_per_week, reports.TOP_SONGS_PER_WEEK_SQL),
    (reports.plays_rollup_year_month_level, reports.PLAYS_ROLLUP_YEAR_MONTH_LEVEL_SQL),
    (reports.cumulative_song_plays, reports.CUMULATIVE_SONG_PLAYS_SQL),
    (reports.plays_by_release_decade, reports.PLAYS_BY_RELEASE_DECADE_SQL),
    (reports.songs_never_played, reports.SONGS_NEVER_PLAYED_SQL),
    (reports.unmatched_plays_report, reports.UNMATCHED_PLAYS_REPORT_SQL),
    (reports.case_insensitive_match_candidates, reports.CASE_INSENSITIVE_MATCH_CANDIDATES_SQL),
    (reports.catalog_title_collisions, reports.CATALOG_TITLE_COLLISIONS_SQL),
    (reports.artist_name_conflicts, reports.ARTIST_NAME_CONFLICTS_SQL),
    (reports.similar_song_matches, reports.SIMILAR_SONG_MATCHES_SQL),
    (reports.concurrent_streams, reports.CONCURRENT_STREAMS_SQL),
    (reports.upgrade_funnel, reports.UPGRADE_FUNNEL_SQL),
    (reports.song_skip_rates, reports.SONG_SKIP_RATES_SQL),
    (reports.song_feedback, reports.SONG_FEEDBACK_SQL),
    (reports.artist_payout_shares, reports.ARTIST_PAYOUT_SHARES_SQL),
]

# Builders whose NOT NULL check rejects the odd tables (plays with a null user id).
FAIL_ON_ODD = {"build_songplays", "build_users", "build_time"}


@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}" for j, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, job, sql, scale):
    folder = oracle.data_dir(scale)
    if scale == "odd" and job.__name__ in FAIL_ON_ODD:
        with pytest.raises(Exception, match="NOT NULL"):
            job(spark, folder).collect()
        return
    oracle.assert_same(job(spark, folder), sql, folder)
