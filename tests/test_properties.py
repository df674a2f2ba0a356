"""Results do not depend on input order, partitioning, repeated input rows or the session time zone."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from cadence.operators import activity, star
from tests import oracle

TITLES = st.sampled_from(["Blue", "blue", "Red ", "Green"])
ARTISTS = st.sampled_from(["Ana", "Cy", "CY"])
PLAYS = st.lists(
    st.tuples(
        st.sampled_from(["NextSong", "Home"]),
        st.sampled_from(["1", "2", "", "77", None]),
        st.sampled_from(["free", "paid"]),
        TITLES,
        ARTISTS,
        st.integers(1_541_000_000_000, 1_541_000_100_000),
    ),
    min_size=1,
    max_size=40,
)
LOG = "page string, userId string, level string, song string, artist string, ts long"
SONGS = [("S1", "Blue", "A1", "Ana", 200.5, 1999), ("S2", "Blue", "A9", "Ana", 199.5, 0), ("S3", "Green", "A2", "Cy", 1.0, 2001)]
CATALOG = "song_id string, title string, artist_id string, artist_name string, duration double, year long"


def _log(spark, rows, parts):
    df = spark.createDataFrame(rows, LOG)
    return df.withColumn("sessionId", df.ts % 7).withColumn("location", df.level).withColumn(
        "userAgent", df.level
    ).withColumn("firstName", df.level).withColumn("lastName", df.level).withColumn("gender", df.level).repartition(parts)


@settings(max_examples=8, deadline=None)
@given(rows=PLAYS, parts=st.integers(1, 5))
def test_fact_rows_ignore_order_partitions_and_repeats(spark, rows, parts):
    catalog = spark.createDataFrame(SONGS, CATALOG)
    once = sorted(map(tuple, star.songplay_rows(_log(spark, rows, 1), catalog).collect()), key=oracle._key)
    again = rows[::-1] + rows[: len(rows) // 2]
    shuffled = sorted(map(tuple, star.songplay_rows(_log(spark, again, parts), catalog).collect()), key=oracle._key)
    assert once == shuffled


@settings(max_examples=5, deadline=None)
@given(rows=PLAYS)
def test_user_reports_ignore_repeats(spark, rows):
    base = _log(spark, rows, 2)
    doubled = _log(spark, rows + rows, 3)
    for report in (activity.users_latest, activity.level_changes):
        a = sorted(map(tuple, report(base).collect()), key=oracle._key)
        b = sorted(map(tuple, report(doubled).collect()), key=oracle._key)
        assert a == b


def test_time_dimension_ignores_session_time_zone(spark):
    log = spark.read.parquet(f"{oracle.data_dir('sf0.001')}/listen_log.parquet")
    catalog = spark.read.parquet(f"{oracle.data_dir('sf0.001')}/song_catalog.parquet")
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            fact = star.songplay_rows(log, catalog)
            results.append(sorted(map(tuple, star.build_time(fact).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
