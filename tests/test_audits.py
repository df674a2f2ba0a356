"""Reports on raw deliveries and on the columns of a table, over small made-up tables."""

from __future__ import annotations

import json

import numpy as np
import pytest

from cadence import schemas
from cadence.operators import profile
from cadence.plans import ingest
from tests.test_loading import PATHS, SONGS, docs_df, lines_df

EVENT = {
    "artist": "Cy", "auth": "Logged In", "firstName": "Al", "gender": "M", "itemInSession": 0, "lastName": "Ra", "length": 99.5,
    "level": "free", "location": "Bath, UK", "method": "PUT", "page": "NextSong", "registration": 1541000000000.0, "sessionId": 1,
    "song": "Green", "status": 200, "ts": 1541121934796, "userAgent": "x", "userId": "7",
}
SONG = {**dict.fromkeys(ingest.SONG_KEYS), **SONGS[0]}


@pytest.fixture
def landed(spark, tmp_path):
    """Writes the tables of a landing folder and returns the folder."""

    def write(lines: dict[str, list[str]], docs: dict[str, str], log: list[dict] = ()) -> str:
        frames = {
            "incoming_log_lines": lines_df(spark, lines),
            "incoming_song_docs": docs_df(spark, docs),
            "log_jsonpaths": spark.createDataFrame(list(enumerate(PATHS, 1)), "position int, path string"),
            "listen_log": spark.createDataFrame(list(log), schemas.LANDED_LOG),
        }
        for name, frame in frames.items():
            frame.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write


def test_every_file_is_audited(spark, landed):
    song = json.dumps(SONG, indent=4) + "\n"
    folder = landed(
        {
            "log/a.json": [json.dumps({**EVENT, "ts": 10}), json.dumps({**EVENT, "ts": 5}), "", '{"page": "Ho', json.dumps({**EVENT, "ts": 1, "userId": "abc"})],
            "log/pretty.json": ["{", '"page": "Home", "ts": 7', "}", "{", '"page": "Home"', "}"],
            "log/blank.json": ["", "  "],
        },
        {"song/x.json": song, "song/cut.json": song[:-9]},
    )
    got = {r.file_path: tuple(r)[1:] for r in ingest.file_load_audit(spark, folder).collect()}
    assert got == {
        "log/a.json": ("log", 5, 4, 2, 2, 5, 10),
        "log/pretty.json": ("log", 6, 2, 2, 0, 7, 7),
        "log/blank.json": ("log", 2, 0, 0, 0, None, None),
        "song/x.json": ("song", song.count("\n"), 1, 1, 0, None, None),
        "song/cut.json": ("song", song[:-9].count("\n") + 1, 1, 0, 1, None, None),
    }


def test_undeclared_and_missing_keys_are_counted_per_file(spark, landed):
    renamed = {("firstname" if k == "firstName" else k): v for k, v in EVENT.items()}
    no_year = {k: v for k, v in SONG.items() if k != "year"}
    folder = landed(
        {"log/a.json": [json.dumps(EVENT), json.dumps(renamed), json.dumps(renamed), '{"cut": 1, "pa'], "log/b.json": [json.dumps(EVENT)]},
        {"song/x.json": json.dumps({**no_year, "mood": "calm"}), "song/y.json": json.dumps(SONG)},
    )
    got = {tuple(r) for r in ingest.json_key_drift_report(spark, folder).collect()}
    assert got == {
        ("log/a.json", "firstname", "extra", 2), ("log/a.json", "firstName", "missing", 2),
        ("song/x.json", "mood", "extra", 1), ("song/x.json", "year", "missing", 1),
    }


def test_records_delivered_again_are_found_in_the_landed_log(spark, landed):
    other = {**EVENT, "ts": EVENT["ts"] + 5, "gender": None}
    log = [{**EVENT, "source_file": "one"}, {**EVENT, "source_file": "two"}, {**other, "source_file": "three"}]
    new = {**EVENT, "song": "Red"}
    folder = landed(
        {"log/again.json": [json.dumps(x) for x in (EVENT, EVENT, other, new)], "log/new.json": [json.dumps(new), '{"pa']}, {}, log
    )
    got = {r.file_path: (r.records, r.already_landed, r.landed_files) for r in ingest.redelivered_records(spark, folder).collect()}
    assert got == {"log/again.json": (4, 3, ["one", "three", "two"]), "log/new.json": (1, 0, [])}


def test_column_profile(spark):
    rows = [("x", 1, 0.5), ("", None, 0.5), (None, 2, None), ("éé", 2, 12345678.0), ("x", 1, 0.5)]
    got = profile.column_profile(spark.createDataFrame(rows, "`a.b` string, n int, d double"), "t").collect()
    assert {tuple(r) for r in got} == {
        ("t", "a.b", 5, 1, 1, 3, "", "éé", 4),
        ("t", "n", 5, 1, 0, 2, "1", "2", None),
        ("t", "d", 5, 1, 0, 2, "0.5", "12345678.0", None),
    }
    empty = profile.column_profile(spark.createDataFrame([], "s string"), "t").collect()
    assert [tuple(r) for r in empty] == [("t", "s", 0, 0, 0, 0, None, None, None)]
