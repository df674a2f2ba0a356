"""Refreshing the star, loading deliveries, staging with own limits and erasing users, on given tables and made-up rows."""

from __future__ import annotations

import json
import os
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from cadence.operators import privacy, star
from cadence.plans import ingest, tables
from tests.test_loading import PATHS

STAR = ("songplays", "users", "songs", "artists", "time")


def stored(spark, database):
    """The rows of each star table without the ids, and the ids."""
    frames = {name: spark.table(f"{database}.{name}").drop("songplay_id") for name in STAR}
    ids = [r[0] for r in spark.table(f"{database}.songplays").select("songplay_id").collect()]
    return {name: Counter(map(tuple, f.collect())) for name, f in frames.items()}, ids


def test_erased_users_keep_their_rows_but_not_their_data(spark):
    # Made-up people.
    people = [("1", "Ann", 10, "NextSong"), ("1", "Ann", 11, "Cancellation Confirmation"), ("2", "Bob", 20, "NextSong"), ("3", "Cy", 30, "Cancellation Confirmation"), ("3", "Cy", 30, "Home"),
              ("", None, 11, "Home"), (None, None, 30, "Error"), ("", None, 20, "Home"), ("", None, None, "Cancellation Confirmation"), ("-1", "Di", 40, "Home"), ("-2", "Ed", None, "Home"), ("1", "Ann", 10, "NextSong")]
    rows = [(u, n, "L", "F", 1.5, "Here, CA", "agent", s, p) for u, n, s, p in people]
    log = spark.createDataFrame(rows, "userId string, firstName string, lastName string, gender string, registration double, location string, userAgent string, sessionId long, page string")
    out = privacy.erase_users(log).collect()
    assert len(out) == len(rows) and Counter(r.page for r in out) == Counter(r[-1] for r in rows)
    erased = [r for r in out if r.lastName is None]
    assert all(r[c] is None for r in erased for c in privacy.PERSONAL_COLUMNS)
    assert Counter((r.sessionId, r.page) for r in erased) == Counter([(10, "NextSong"), (10, "NextSong"), (11, "Cancellation Confirmation"), (11, "Home"), (30, "Cancellation Confirmation"), (30, "Home"), (30, "Error")])
    names = {s: {r.userId for r in erased if r.sessionId in s and r.userId} for s in ((10, 11), (30,))}
    assert all(len(n) == 1 and -(2**31) <= int(min(n)) < -2 for n in names.values()) and names[10, 11] != names[30,]
    kept = Counter((r.userId, r.firstName) for r in out if r.lastName)
    assert kept == Counter([("2", "Bob"), ("", None), ("", None), ("-1", "Di"), ("-2", "Ed")])


def write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_staging_keeps_fractions_and_long_texts(spark, tmp_path):
    events = [{"page": "NextSong", "length": 201.12345, "song": "x" * 300, "ts": 1}, {"page": "NextSong", "length": 0.5, "ts": 2}, {"page": "y", "length": "soon", "ts": 3}]
    write(f"{tmp_path}/log/2018/a.json", "\n".join(map(json.dumps, events)) + "\n\n{broken\n")
    write(f"{tmp_path}/log/2018/11/empty.json", "")
    write(f"{tmp_path}/song/A/B/1.json", json.dumps({"song_id": "S1", "title": "é" * 9, "duration": 99.00001, "artist_latitude": 40.71455}, indent=2))
    load = lambda **limits: {r.table_name: tuple(r)[1:] for r in ingest.load_staging(spark, f"{tmp_path}/log", f"{tmp_path}/song", PATHS, "staging_db", **limits).collect()}
    assert load(scale=5, max_bytes=65535) == {"staging_events": (1, 4, 2, 2, Decimal("201.62345"), 300), "staging_songs": (1, 1, 1, 0, Decimal("99.00001"), 18)}
    assert spark.table("staging_db.staging_songs").first().artist_latitude == Decimal("40.71455")
    errors = {(r.colname, r.err_reason, r.col_type, r.col_length) for r in spark.table("staging_db.load_errors").collect()}
    assert errors == {("length", "type", "decimal(18,5)", None), (None, "malformed", None, None)}
    assert load() == {"staging_events": (1, 4, 1, 3, Decimal("1"), 8), "staging_songs": (1, 1, 1, 0, Decimal("99"), 18)}
    assert ("song", "length", "varchar", 256) in {(r.colname, r.err_reason, r.col_type, r.col_length) for r in spark.table("staging_db.load_errors").collect()}
    with pytest.raises(ingest.LoadFailed, match="staging_events"):
        load(max_errors=1)
