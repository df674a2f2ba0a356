"""Stored tables: layout, failure behaviour, appends and the end-to-end run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cadence import schemas
from cadence.plans import ingest, tables
from cadence.plans import star as star_jobs
from tests import oracle


def test_bucketed_fact_joins_time_without_exchange(spark):
    out = star_jobs.store_star_with_layout(spark, oracle.data_dir("sf0.001"), database="layout_db", buckets=4)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert out.count() == spark.table("layout_db.songplays").count()
    assert set(tables.list_tables(spark, "layout_db")) >= {"songplays", "users", "songs", "artists", "time"}


def test_failed_replace_keeps_previous_contents(spark):
    good = spark.createDataFrame([(1, "a", "b", "F", "free")], "user_id int, first_name string, last_name string, "
                                 "gender string, level string")
    tables.replace_table(good, schemas.USERS, "keep_db")
    bad = spark.createDataFrame([(None, "x", "y", "M", "paid")], good.schema)
    with pytest.raises(Exception, match="NOT NULL"):
        tables.replace_table(bad, schemas.USERS, "keep_db")
    assert [tuple(r) for r in spark.table("keep_db.users").collect()] == [(1, "a", "b", "F", "free")]


def test_etl_run_twice_doubles_tables_with_unique_ids(spark):
    folder = oracle.data_dir("sf0.001")
    first = {r.step: r for r in ingest.run_etl(spark, folder, database="etl_twice", max_errors=10**9).collect()}
    assert all(r.status == "ok" for r in first.values())
    counts = {t: spark.table(f"etl_twice.{t}").count() for t in ("staging_events", "songplays", "time")}
    ingest.run_etl(spark, folder, database="etl_twice", max_errors=10**9)
    for t, n in counts.items():
        assert spark.table(f"etl_twice.{t}").count() == 2 * n
    ids = spark.table("etl_twice.songplays").select("songplay_id")
    assert ids.distinct().count() == ids.count()


def test_etl_stops_at_the_first_failed_load(spark):
    steps = [tuple(r) for r in ingest.run_etl(spark, oracle.data_dir("sf0.01"), database="etl_fail", on_failure="report").collect()]
    assert steps[0] == ("load_events", "failed", 0)
    assert all(s[1] == "skipped" for s in steps[1:])
    with pytest.raises(Exception, match="load_events"):
        ingest.run_etl(spark, oracle.data_dir("sf0.01"), database="etl_fail")


def test_new_deliveries_pick_first_copies_after_checkpoint(spark):
    arrivals = spark.read.parquet(f"{oracle.data_dir('sf0.01')}/file_arrivals.parquet")
    out = ingest.new_deliveries(arrivals, checkpoint=100).collect()
    first = {}
    for r in arrivals.collect():
        first[r.file_path] = min(first.get(r.file_path, r.delivery_id), r.delivery_id)
    assert all(r.delivery_id > 100 for r in out)
    assert all((r.action == "load") == (first[r.file_path] == r.delivery_id) for r in out)
    assert len({r.checkpoint for r in out}) == 1 and out[0].checkpoint == max(r.delivery_id for r in out)
    keys = [(r.arrived_at, r.delivery_id) for r in out]
    assert keys == sorted(keys)


def test_upserted_catalog_has_one_latest_row_per_song(spark):
    merged = ingest.upsert_song_catalog(spark, oracle.data_dir("sf0.01"), database="upsert_db")
    assert merged.select("song_id").distinct().count() == merged.count()
    first = sorted(map(tuple, merged.collect()))
    again = ingest.upsert_song_catalog(spark, oracle.data_dir("sf0.01"), database="upsert_db")
    assert sorted(map(tuple, again.collect())) == first


def test_export_partitions_hold_every_fact_row(spark, scratch_dir):
    folder = oracle.data_dir("sf0.001")
    out = star_jobs.export_star_to_folders(spark, folder, path=f"{scratch_dir}/export")
    total = sum(r.rows for r in out.collect())
    assert total == star_jobs.assign_songplay_ids(spark, folder).count()
    back = spark.read.parquet(f"{scratch_dir}/export")
    assert back.where(F.year("start_time") != F.col("year")).count() == 0


def test_star_join_makes_every_combination_of_dimension_rows(spark, monkeypatch):
    monkeypatch.setattr(star_jobs, "MANIFOLD_ARTISTS", 1)  # one of the two artists with several rows is sent to all tasks
    frames = {
        "songplays": spark.sql("SELECT id AS songplay_id, TIMESTAMP_NTZ '2018-11-04 13:00:00' AS start_time, 1 AS user_id, IF(id = 3, NULL, 'free') AS level, "
                               "'s' || id AS song_id, 'a' || id AS artist_id FROM range(5)"),
        "users": spark.sql("SELECT 1 AS user_id, n AS first_name, 'x' AS last_name, 'free' AS level FROM VALUES ('Ann'), ('Bo') t(n)"),
        "songs": spark.sql("SELECT 's' || id AS song_id, 'T' AS title, 1999 AS year, CAST(200 AS DECIMAL(18,0)) AS duration FROM range(4)"),
        "artists": spark.sql("SELECT 'a' || a.id AS artist_id, 'N' || b.id AS name, CAST(NULL AS STRING) AS location FROM range(4) a JOIN range(4) b ON b.id <= a.id"),
    }
    rows = star_jobs.star_join(frames).collect()
    want = [(i, u, None if i == 4 else "T", n) for i in range(5) for u in ([None] if i == 3 else ["Ann", "Bo"]) for n in ([None] if i == 4 else [f"N{k}" for k in range(i + 1)])]
    assert sorted(map(str, ((r.songplay_id, r.first_name, r.title, r.artist_name) for r in rows))) == sorted(map(str, want))
    assert {(r.hour, r.weekday) for r in rows} == {(13, 0)}
