"""Similar songs, overlapping streams, funnels and missing events against plain computations on made-up rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.operators import behaviour, charts, similarity


@pytest.mark.parametrize("threshold", [0.3, 0.6, 1.0])
def test_similar_sets_equal_all_pairs(spark, threshold):
    r = random.Random(7)
    words = ["the", "a", *[f"w{i}" for i in range(25)]]
    text = lambda: r.choice([" ", "\t", "  "]).join(r.choices(words, [20, 15] + [1] * 25, k=r.randint(0, 7)))
    sides = [[text() for _ in range(300)] for _ in range(2)]
    sets = [{frozenset(t.split()) for t in side} - {frozenset()} for side in sides]
    want = {(a, b): len(a & b) / len(a | b) for a in sets[0] for b in sets[1] if len(a & b) / len(a | b) >= threshold}
    frames = [spark.createDataFrame([(t,) for t in side], "t string").select(similarity.word_set("t").alias("words")) for side in sides]
    got = similarity.similar_sets(*frames, threshold).collect()
    assert len(got) == len(want) and {(frozenset(x.left_words), frozenset(x.right_words)): x.similarity for x in got} == want


def test_similar_songs_ignore_case_order_and_featured_artists(spark):
    songs = spark.createDataFrame([("S2", "Blue Moon", "Ana"), ("S1", "moon  BLUE", "ana"), ("S3", "Red", "Cy"), ("S4", None, "Bo")], "song_id string, title string, artist_name string")
    plays = [("Blue Moon", "Ana feat. Bo"), ("Blue Moon", "Ana feat. Bo"), ("blue moon", "ANA"), ("Red", "Cy"), ("Rouge", "Cy"), (None, "Cy"), ("", "")]
    log = spark.createDataFrame([("NextSong", s, a) for s, a in plays], "page string, song string, artist string")
    got = {(x.song, x.artist): (x.song_id, x.similarity, x.plays) for x in charts.similar_song_matches(log, songs).collect()}
    assert got == {("Blue Moon", "Ana feat. Bo"): ("S1", 0.6, 2), ("blue moon", "ANA"): ("S1", 1.0, 1)}


def test_concurrent_streams_equal_a_look_at_every_instant(spark):
    r = random.Random(11)
    rows = [(f"u{r.randint(1, 6)}", r.randint(1, 3), 3_590_000 + 1000 * r.randint(0, 60), r.choice([0.0, 0.5, 2.5, 7.4, 30.0])) for _ in range(120)]
    rows += rows[:20] + [("u9", 1, 0, 5.0), ("u9", 2, 5000, 5.0), ("", 1, 0, 9.0), ("u8", None, 0, 9.0), ("u8", 1, 0, float("nan")), ("u7", 1, 0, 1e30), ("u7", 2, 50, 1.0)]
    want = {}
    for user in {u for u, *_ in rows if u}:
        own = [(s, ts, int(n + 0.5)) for u, s, ts, n in rows if u == user and s is not None and n == n]
        times = range(min([t for _, t, _ in own], default=0), max([t for _, t, _ in own], default=0) + 40_000, 50)
        playing = []
        for t in times:
            count = 0
            for session in {s for s, *_ in own}:
                started = [(ts, n) for s, ts, n in own if s == session and ts <= t]
                count += bool(started) and any(t < ts + 1000 * n for ts, n in started if ts == max(started)[0])
            playing.append(count)
        if max(playing, default=0) >= 2:
            want[user] = (max(playing), 50 * sum(n >= 2 for n in playing), times[next(i for i, n in enumerate(playing) if n >= 2)])
    log = spark.createDataFrame([("NextSong", *x) for x in rows], "page string, userId string, sessionId long, ts long, length double")
    got = {x.user_id: (x.max_streams, x.overlap_ms, x.first_overlap_ts) for x in behaviour.concurrent_streams(log).collect()}
    assert got == want and "u7" in want and "u9" not in want


def test_funnel_stages_come_strictly_one_after_the_other(spark):
    hour = 3_600_000
    visits = [("a", "x", 0), ("a", "y", 0), ("a", "y", hour), ("a", "z", 3 * hour), ("b", "y", 0), ("b", "x", 1), ("c", "x", 5), ("c", "z", 9), ("d", "x", 0), ("d", "y", 3 * hour), ("", "x", 0)]
    log = spark.createDataFrame(visits * 2, "userId string, page string, ts long")
    rows = [tuple(r) for r in behaviour.funnel(log, ["x", "y", "z", "none"]).orderBy("stage").collect()]
    assert rows == [(1, "x", 4, 1.0, None), (2, "y", 2, 0.5, 2.0), (3, "z", 1, 0.25, 2.0), (4, "none", 0, 0.0, None)]
    assert [tuple(r) for r in behaviour.funnel(log.limit(0), ["x", "y"]).orderBy("stage").collect()] == [(1, "x", 0, None, None), (2, "y", 0, None, None)]


@pytest.mark.parametrize("chunk", [1, 4, 1024])
def test_missing_events_equal_a_plain_search(spark, chunk):
    r = random.Random(chunk)
    sessions = {s: {i for i in range(r.randint(1, 30)) if r.random() < 0.9 or s % 4 == 0} for s in range(60)} | {99: {5000}, 98: {0, 3000}}
    rows = [(s, i) for s, own in sessions.items() for i in own] * 2 + [(None, 3), (1, None), (2, -4)]
    r.shuffle(rows)
    frame = spark.createDataFrame(rows, "sessionId long, itemInSession long")
    want = {}
    for s, own in sessions.items():
        holes = sorted(set(range(max(own, default=0) + 1)) - own) if own else []
        if holes:
            want[s] = (max(own), len(own), len(holes), holes[0])
    parts = [frame.where("sessionId % 2 = 0"), frame.where("sessionId % 3 != 0 or sessionId % 2 = 1").withColumn("itemInSession", F.col("itemInSession").cast("int"))]
    got = {x.session_id: (x.last_item, x.found, x.missing, x.first_missing) for x in behaviour.missing_events(parts, chunk).collect()}
    assert got == want


def test_similar_sets_of_any_size_are_found_by_several_words_together(spark):
    rnd = random.Random(3)
    sides = [[], []]
    for size in (1, 2, 5, 9, 13, 14, 20, 27, 28, 45):
        for _ in range(6):
            words = rnd.sample([f"w{i}" for i in range(60)], size)
            sides[0].append(words)
            sides[1].append(words[size // 4 :] + [f"x{i}" for i in range(size // 9)])
    sets = [{frozenset(words) for words in side} for side in sides]
    want = {(a, b) for a in sets[0] for b in sets[1] if len(a & b) / len(a | b) >= 0.6}
    frames = [spark.createDataFrame([(sorted(words),) for words in side], "words array<string>") for side in sets]
    found = similarity.similar_sets(*frames, 0.6)
    assert {(frozenset(r.left_words), frozenset(r.right_words)) for r in found.collect()} == want
    assert [len(similarity._choices(together, 5)) for together in (2, 3)] == [10, 10]


def test_weekly_chart_counts_the_plays_once(spark):
    fact = spark.sql("SELECT timestamp_ntz'2018-11-05 10:00:00' + make_dt_interval(id) AS start_time, concat('S', id % 3) AS song_id FROM range(14)")
    chart = charts.top_songs_per_week(fact, 1)
    assert "start_time" not in chart._jdf.queryExecution().analyzed().toString()
    assert {(str(r.week_start), r.song_id, r.plays, r.prev_rank) for r in chart.collect()} == {("2018-11-05", "S0", 3, None), ("2018-11-12", "S1", 3, None)}
