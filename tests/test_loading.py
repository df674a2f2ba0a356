"""Raw JSON loading: records, conversions, rejects, and the star built from them."""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pytest
from pyspark.sql import functions as F

from cadence import schemas
from cadence.operators import star
from cadence.plans import ingest, tables

# A small made-up song catalog and activity log covering rounding, fan-out,
# duplicate keys, case, empty strings, null keys and millisecond cut-off.
SONGS = [
    {"song_id": "S1", "title": "Blue", "artist_id": "A1", "artist_name": "Ana", "artist_latitude": 40.5,
     "artist_longitude": -73.5, "duration": 269.8, "year": 1984},
    {"song_id": "S1", "title": "Blue", "artist_id": "A1", "artist_name": "Ana", "artist_latitude": 40.5,
     "artist_longitude": -73.5, "duration": 270.2, "year": 1984},
    {"song_id": "S2", "title": "Blue", "artist_id": "A1", "artist_name": "Ana", "artist_latitude": 40.5,
     "artist_longitude": -73.5, "duration": 200.4, "year": 0},
    {"song_id": "S3", "title": "Red", "artist_id": "A1", "artist_name": "Ana feat. Bo", "duration": 180, "year": 2001},
    {"song_id": "S4", "title": "Green", "artist_id": "A2", "artist_name": "Cy", "artist_latitude": None,
     "artist_location": "", "duration": 99.5, "year": 1999, "extra": 1},
]
EVENTS = [
    {"page": "NextSong", "userId": "101", "level": "free", "sessionId": 1, "artist": "Cy", "song": "Green",
     "ts": 1541121934796, "registration": 1541000000000.0},
    {"page": "NextSong", "userId": "101", "level": "free", "sessionId": 1, "artist": "Cy", "song": "Green",
     "ts": 1541121934100},
    {"page": "NextSong", "userId": "101", "level": "paid", "sessionId": 2, "artist": "Ana", "song": "Blue",
     "ts": 1541289600000},
    {"page": "NextSong", "userId": 7, "level": "free", "sessionId": 3, "artist": "cy", "song": "Green",
     "ts": 1541289601000},
    {"page": "Home", "userId": "", "level": "free", "sessionId": 4, "ts": 1541289602000},
    {"page": "Home", "userId": "9", "level": "free", "sessionId": 5, "artist": "Cy", "song": "Green",
     "ts": 1541289603000},
    {"page": "NextSong", "userId": "8", "level": "paid", "sessionId": 6, "artist": "Cy", "song": "Green",
     "ts": 1546300799999},
    {"page": "NextSong", "userId": "8", "level": "paid", "sessionId": 6, "artist": "Cy", "song": None,
     "ts": 1546300800000},
]
PATHS = [f"$['{c}']" for c in schemas.STAGING_EVENTS.columns]


def lines_df(spark, files: dict[str, list[str]]):
    rows = [(path, i + 1, line) for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string")


def docs_df(spark, files: dict[str, str]):
    return spark.createDataFrame(list(files.items()), "file_path string, content string")


def load_fixture(spark):
    lines = lines_df(spark, {"log/a.json": [json.dumps(e) for e in EVENTS]})
    docs = docs_df(spark, {f"song/{i}.json": json.dumps(s, indent=4) + "\n" for i, s in enumerate(SONGS)})
    events = ingest.parse_event_lines(lines, PATHS)
    songs = ingest.parse_song_docs(docs)
    return events, songs


def test_pretty_printed_file_gives_one_record_per_object(spark):
    text = (json.dumps(EVENTS[0], indent=2) + "\n\n" + json.dumps(EVENTS[2], indent=2)).split("\n")
    parsed = ingest.parse_event_lines(lines_df(spark, {"log/p.json": text}), PATHS)
    rows = sorted((r.line_no, r.ts) for r in parsed.collect())
    second = text.index("{", 1) + 1
    assert rows == [(1, 1541121934796), (second, 1541289600000)]


def test_song_document_with_two_objects_and_a_truncated_one(spark):
    two = json.dumps(SONGS[0], indent=4) + "\n" + json.dumps(SONGS[3], indent=4) + "\n"
    cut = json.dumps(SONGS[1], indent=4)[:80]
    parsed = ingest.parse_song_docs(docs_df(spark, {"song/two.json": two, "song/cut.json": cut}))
    rows = sorted((r.file_path, r.line_no, r.song_id, r.errors == []) for r in parsed.collect())
    first_lines = json.dumps(SONGS[0], indent=4).count("\n") + 2
    assert rows == [
        ("song/cut.json", 1, None, False),
        ("song/two.json", 1, "S1", True),
        ("song/two.json", first_lines, "S3", True),
    ]


def test_records_must_be_exactly_one_object(spark):
    """Made-up deliberately broken records, each on a line of its own."""
    bad = ['{"song": "x"}] junk', '{"song": "x"}}', '{"song": "x"},{"song": "y"}', '{"song": "x", "song": "y"}',
           '{"song": "x"} junk', '["x"]', '"x"', '{"song": "x"},', '{"song": "x"}, "y"']
    good = ['{"song": "a}{b"}', '  {"song": "]"} ', '{}', '{"song": "\\"}{"}']
    parsed = ingest.parse_event_lines(lines_df(spark, {"log/x.json": bad + good}), PATHS).collect()
    assert {r.text for r in parsed if r.whole} == set(good)
    assert {r.song for r in parsed if r.whole} == {"a}{b", "]", None, '"}{'}


def test_a_document_of_many_records_with_long_texts_is_split(spark):
    """Long strings full of escapes and braces must not exhaust the stack of the pattern matcher."""
    text = "".join(json.dumps({"song_id": f"S{i}", "title": '"}{' * 20, "note": '"}{\\' * 20_000 if i == 5 else ""}) for i in range(300))
    parsed = ingest.parse_song_docs(docs_df(spark, {"song/many.json": text}))
    assert parsed.where("size(errors) = 0").select("song_id").distinct().count() == 300


def test_the_last_record_on_a_line_wins_in_the_catalog(spark):
    docs = docs_df(spark, {"song/a.json": '{"song_id": "S", "title": "z"}{"song_id": "S", "title": "a"}'})
    catalog = spark.createDataFrame([], schemas.LANDED_SONGS)
    merged = ingest.merge_song_catalog(catalog, ingest.incoming_songs_landed(docs))
    assert [(r.song_id, r.title) for r in merged.collect()] == [("S", "a")]


def test_path_count_must_match_columns():
    with pytest.raises(ValueError):
        ingest.event_fields(PATHS[:17])


def test_event_loader_matches_a_python_parse(spark):
    """Every raw record of the sample log, loaded by Spark and by a plain Python parse."""
    from tests.oracle import data_dir

    lines = spark.read.parquet(f"{data_dir('sf0.01')}/incoming_log_lines.parquet")
    parsed = ingest.parse_event_lines(lines, PATHS)
    good = {(r.file_path, r.line_no): r for r in parsed.where(F.size("errors") == 0).collect()}
    by_file: dict[str, list] = {}
    for r in lines.collect():
        by_file.setdefault(r.file_path, []).append((r.line_no, r.line))
    expected = {}
    for path, rows in by_file.items():
        rows = [(n, t) for n, t in sorted(rows) if t.strip()]
        if rows and rows[0][1] == "{":
            records, current = [], None
            for n, t in rows:
                if t == "{":
                    current = [n, [t]]
                    records.append(current)
                else:
                    current[1].append(t)
            records = [(n, "\n".join(ts)) for n, ts in records]
        else:
            records = rows
        for n, text in records:
            try:
                obj = json.loads(text, object_pairs_hook=_no_duplicates)
            except ValueError:
                continue
            if not isinstance(obj, dict):
                continue
            value = _python_row(obj)
            if value is not None:
                expected[(path, n)] = value
    assert set(good) == set(expected)
    for key, want in expected.items():
        got = good[key]
        assert (got.userId, got.ts, got.song, got.sessionId) == want


def test_loading_the_same_files_again_leaves_the_stored_log_unread(spark, monkeypatch):
    database = "again_" + uuid.uuid4().hex[:12]
    tables.replace_rows(spark.createDataFrame([], schemas.LANDED_LOG), database, ingest.LOG_TABLE)
    lines = lines_df(spark, {"log/a.json": [json.dumps(e) for e in EVENTS]})
    first = ingest.incremental_log_load(spark, database, lines, PATHS).collect()
    read = []
    monkeypatch.setattr(ingest, "_checkpointed", lambda df, run=ingest._checkpointed: (read.extend(df.inputFiles()), run(df))[1])
    again = ingest.incremental_log_load(spark, database, lines, PATHS).collect()
    assert len(first) == len(EVENTS) and sorted(map(str, again)) == sorted(map(str, first))
    assert not [path for path in read if f"/{ingest.LOG_TABLE}-" in path]


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _python_row(obj):
    """(userId, ts, song, sessionId) of a record, or None when a field is bad."""
    for name in ("userId", "sessionId", "itemInSession", "status"):
        v = obj.get(name)
        if v is None or v == "":
            continue
        try:
            n = int(str(v).strip())
        except ValueError:
            return None
        if not -(2**31) <= n < 2**31 or isinstance(v, float):
            return None
    for name, v in obj.items():
        if name in schemas.STAGING_EVENTS.columns and isinstance(v, str) and len(v.encode()) > 256:
            if name not in ("userId", "sessionId", "itemInSession", "status", "ts", "length", "registration"):
                return None
    for name in ("length", "registration", "ts"):
        v = obj.get(name)
        if v not in (None, ""):
            try:
                float(v)
            except ValueError:
                return None
    uid = obj.get("userId")
    uid = None if uid in (None, "") else int(str(uid).strip())
    sid = obj.get("sessionId")
    sid = None if sid in (None, "") else int(str(sid).strip())
    ts = obj.get("ts")
    ts = None if ts in (None, "") else int(str(ts))
    return uid, ts, obj.get("song"), sid


def _write(path, text):
    import os

    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_etl_from_nested_files_then_reset(spark, scratch_dir):
    from cadence.plans import tables

    logs, songs = f"{scratch_dir}/raw/log_data", f"{scratch_dir}/raw/song_data"
    _write(f"{logs}/2018/11/a.json", "\n".join(json.dumps(e) for e in EVENTS[:5]) + "\n")
    _write(f"{logs}/2018/12/31/b.json", "\n".join(json.dumps(e, indent=2) for e in EVENTS[5:]) + "\n")
    for i, s in enumerate(SONGS[:3]):
        _write(f"{songs}/A/B/C/TR{i}.json", json.dumps(s, indent=4) + "\n")
    _write(f"{songs}/A/B/D/TR34.json", json.dumps(SONGS[3], indent=4) + "\n" + json.dumps(SONGS[4], indent=4) + "\n")
    steps = ingest.run_etl_from_files(spark, logs, songs, PATHS, database="files_db")
    assert all(r.status == "ok" for r in steps.collect())
    want = {"staging_events": 8, "staging_songs": 5, "songplays": 4, "users": 4, "songs": 4, "artists": 3, "time": 3}
    assert {t: spark.table(f"files_db.{t}").count() for t in want} == want
    names = tables.reset_warehouse(spark, "files_db")
    assert set(want) <= set(names)
    assert all(spark.table(f"files_db.{t}").count() == 0 for t in want)


def test_a_failed_load_from_files_raises(spark, scratch_dir):
    from cadence.plans.star import StepFailed

    root = f"{scratch_dir}/broken"
    _write(f"{root}/log/a.json", '{"page": \n')  # made-up broken record
    _write(f"{root}/song/a.json", json.dumps(SONGS[0]))
    with pytest.raises(StepFailed, match="load_events"):
        ingest.run_etl_from_files(spark, f"{root}/log", f"{root}/song", PATHS, database="broken_db")


def test_log_files_split_across_tasks_keep_exact_line_numbers(spark, scratch_dir):
    from cadence.sources import raw_files

    root = f"{scratch_dir}/split_logs"
    big = "".join(json.dumps({"n": i, "song": "x" * (i % 17)}) + "\n" for i in range(3000))
    # Made-up odd lines for the test: CRLF endings, blanks, a broken record, no final newline.
    odd = 'one\r\ntwo\n\n  \n{"broken": \nlast'
    _write(f"{root}/2018/11/big.json", big)
    _write(f"{root}/2018/odd.json", odd)
    _write(f"{root}/empty.json", "")
    _write(f"{root}/skip.txt", "not a log\n")
    want = set()
    for rel, text in [("2018/11/big.json", big), ("2018/odd.json", odd)]:
        body = text[:-1] if text.endswith("\n") else text
        want |= {(rel, i + 1, line) for i, line in enumerate(body.split("\n"))}
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = raw_files.read_log_files(spark, root)
        got = {(r.file_path, r.line_no, r.line) for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == want
    assert len(got) == 3000 + 6


def test_lines_are_numbered_where_they_are_read(spark, tmp_path):
    from cadence.sources import raw_files

    for name, n in (("a", 5), ("b", 3)):
        (tmp_path / f"{name}.json").write_text("".join(f"{name}{i}\n" for i in range(1, n + 1)))
    with_auto = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = raw_files.read_log_files(spark, str(tmp_path))
        assert {(r.line, r.line_no) for r in lines.collect()} == {(f"{name}{i}", i) for name, n in (("a", 5), ("b", 3)) for i in range(1, n + 1)}
        assert "SortMergeJoin" not in lines._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", with_auto)
