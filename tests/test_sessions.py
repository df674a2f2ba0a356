"""Stored tables from one session must not hinder the next one over the same warehouse."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

SCRIPT = """
import sys
from pyspark.sql import SparkSession
from cadence.plans import ingest, star, tables
data, root = sys.argv[1:]
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4")
         .config("spark.sql.warehouse.dir", root + "/warehouse").config("spark.checkpoint.dir", root + "/checkpoints").getOrCreate())
n = star.build_time(spark, data).count()
star.store_star_with_layout(spark, data).collect()
assert tables.read_table(spark, tables.DEFAULT_DATABASE, "time").count() == n
ingest.load_staging_events(spark, data).count()
ingest.load_staging_songs(spark, data).count()
ingest.quarantine_bad_log_records(spark, data).count()
ingest.upsert_song_catalog(spark, data).count()
print("STEPS", [r.status for r in ingest.run_etl(spark, data, max_errors=10**9).collect()])
"""


def test_every_writing_job_runs_again_in_a_new_session(tmp_path):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    told = []
    for _ in range(2):
        run = subprocess.run([sys.executable, "-c", SCRIPT, data, str(tmp_path)], capture_output=True, text=True, cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
        if run.returncode:
            pytest.fail(run.stderr[-3000:])
        told.append(run.stdout.partition("STEPS")[2])
    assert told[0] == told[1]
