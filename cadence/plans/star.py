"""Jobs that build, store and check the star schema from the landed log and
song catalog. Each job takes the session and the folder of landed tables.

Writing jobs store into a Spark database (``database``) and return what they
stored, read back from the catalog.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence import schemas
from cadence.functions import timefmt
from cadence.operators import checks, star
from cadence.plans import tables
from cadence.plans.tables import DEFAULT_DATABASE
from cadence.sources import landed


class StepFailed(RuntimeError):
    """A pipeline step failed; the message names the step."""

    def __init__(self, step: str, cause: BaseException):
        super().__init__(f"step {step} failed: {cause}")
        self.step = step
        self.cause = cause


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return landed.listen_log(spark, data_dir), landed.song_catalog(spark, data_dir)


def _store(df: DataFrame, spec: schemas.TableSpec, database: str, buckets: int | None) -> DataFrame:
    tables.replace_table(df, spec, database, buckets)
    return tables.read_table(df.sparkSession, database, spec.name)


# DuckDB statement: the distinct matched plays, before ids are given.
SONGPLAY_ROWS_SQL = """
SELECT DISTINCT
    make_timestamp((e.ts // 1000) * 1000000) AS start_time,
    TRY_CAST(e.userId AS INTEGER) AS user_id,
    e.level AS level,
    s.song_id AS song_id,
    s.artist_id AS artist_id,
    TRY_CAST(e.sessionId AS INTEGER) AS session_id,
    e.location AS location,
    e.userAgent AS user_agent
FROM listen_log e
JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name
WHERE e.page = 'NextSong'
"""

# DuckDB statement: the fact rows with ids given in the eight-column order.
SONGPLAYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY start_time NULLS FIRST, user_id NULLS FIRST,
        level NULLS FIRST, song_id NULLS FIRST, artist_id NULLS FIRST, session_id NULLS FIRST,
        location NULLS FIRST, user_agent NULLS FIRST) - 1 AS BIGINT) AS songplay_id,
    start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM ({SONGPLAY_ROWS_SQL}) r
"""

# DuckDB statement: the users dimension.
USERS_SQL = """
SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS user_id, firstName AS first_name,
    lastName AS last_name, gender, level
FROM listen_log WHERE page = 'NextSong'
"""

# DuckDB statement: the songs dimension, duration rounded half away from zero.
SONGS_SQL = """
SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year,
    CAST(round(duration) AS DECIMAL(18,0)) AS duration
FROM song_catalog
"""

# DuckDB statement: the artists dimension, coordinates rounded half away from zero.
ARTISTS_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
    CAST(round(artist_latitude) AS DECIMAL(18,0)) AS latitude,
    CAST(round(artist_longitude) AS DECIMAL(18,0)) AS longitude
FROM song_catalog
"""

# DuckDB statement: the time dimension over the distinct fact start times.
TIME_SQL = f"""
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
    CAST(week(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
    CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM (SELECT DISTINCT start_time FROM ({SONGPLAY_ROWS_SQL}) r) t
"""


def build_songplays(
    spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE, buckets: int | None = None
) -> DataFrame:
    """Build and store the songplays fact table; return its stored rows."""
    log, catalog = _inputs(spark, data_dir)
    return _store(star.build_songplays(log, catalog, partitions=buckets), schemas.SONGPLAYS, database, buckets)


def build_users(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Build and store the users dimension; fails without writing on a null user id."""
    return _store(star.build_users(landed.listen_log(spark, data_dir)), schemas.USERS, database, None)


def build_songs(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Build and store the songs dimension."""
    return _store(star.build_songs(landed.song_catalog(spark, data_dir)), schemas.SONGS, database, None)


def build_artists(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Build and store the artists dimension."""
    return _store(star.build_artists(landed.song_catalog(spark, data_dir)), schemas.ARTISTS, database, None)


def build_time(
    spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE, buckets: int | None = None
) -> DataFrame:
    """Build songplays, then the time dimension from the stored fact table."""
    fact = build_songplays(spark, data_dir, database, buckets)
    return _store(star.build_time(fact), schemas.TIME, database, buckets)


def assign_songplay_ids(spark: SparkSession, data_dir: str, start: int = 0) -> DataFrame:
    """The fact rows with ids ``start + position`` in the eight-column order."""
    log, catalog = _inputs(spark, data_dir)
    return star.build_songplays(log, catalog, start=start)


STAR_STEPS = ("songplays", "users", "songs", "artists", "time")


def star_frames(log: DataFrame, catalog: DataFrame, start: int = 0) -> dict[str, DataFrame]:
    """The five star tables' rows, computed from a log and catalog (time from the fact rows)."""
    return _frames(star.build_songplays(log, catalog, start=start), log, catalog)


def unnumbered_frames(log: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    """The same rows without songplay ids, which cost a sort of all facts."""
    return _frames(star.songplay_rows(log, catalog), log, catalog)


def _frames(fact: DataFrame, log: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    return {
        "songplays": fact,
        "users": star.build_users(log),
        "songs": star.build_songs(catalog),
        "artists": star.build_artists(catalog),
        "time": star.build_time(fact),
    }


def load_star(
    log: DataFrame,
    catalog: DataFrame,
    database: str,
    mode: str = "overwrite",
    buckets: int | None = None,
    steps: list[dict] | None = None,
) -> list[dict]:
    """Fill the five star tables in order; stop at the first failure.

    ``mode`` 'overwrite' replaces each table (a failed table keeps its previous
    contents), 'append' adds rows and continues ids after the largest stored id.
    The time table is built from the fact table as stored by this run.
    """
    spark = log.sparkSession
    steps = steps if steps is not None else []
    specs = {s.name: s for s in schemas.STAR_TABLES}
    start = 0
    if mode == "append":
        top = tables.max_value(spark, database, "songplays", "songplay_id")
        start = 0 if top is None else top + 1
    fact_written = None
    for name in STAR_STEPS:
        if any(s["status"] == "failed" for s in steps):
            steps.append({"step": name, "status": "skipped", "rows_written": 0})
            continue
        began = time.monotonic()
        try:
            if name == "songplays":
                df = star.build_songplays(log, catalog, start=start, partitions=buckets)
            elif name == "users":
                df = star.build_users(log)
            elif name == "songs":
                df = star.build_songs(catalog)
            elif name == "artists":
                df = star.build_artists(catalog)
            else:
                df = star.build_time(fact_written)
            before = _count_if_exists(spark, database, name) if mode == "append" else 0
            if mode == "append":
                tables.append_table(df, specs[name], database, buckets)
            else:
                tables.replace_table(df, specs[name], database, buckets)
            after = tables.read_table(spark, database, name).count()
            if name == "songplays":
                fact_written = tables.read_table(spark, database, name)
                if mode == "append":
                    fact_written = fact_written.where(F.col("songplay_id") >= F.lit(start))
            steps.append({"step": name, "status": "ok", "rows_written": after - before, "seconds": time.monotonic() - began})
        except Exception as exc:
            steps.append({"step": name, "status": "failed", "rows_written": 0, "error": StepFailed(name, exc)})
    return steps


def _count_if_exists(spark: SparkSession, database: str, name: str) -> int:
    if not spark.catalog.tableExists(f"{database}.{name}"):
        return 0
    return tables.read_table(spark, database, name).count()


def load_star_from_landed(
    spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE, buckets: int | None = None
) -> DataFrame:
    """Rebuild the five star tables from the landed log and catalog, replacing them.

    Returns (table_name, row_count) per star table. Raises naming the failed
    step; that table and the later ones keep their previous contents.
    """
    log, catalog = _inputs(spark, data_dir)
    steps = load_star(log, catalog, database, mode="overwrite", buckets=buckets)
    for s in steps:
        if s["status"] == "failed":
            raise s["error"]
    counts = {name: tables.read_table(spark, database, name) for name in STAR_STEPS}
    return checks.row_counts(counts).select("table_name", "row_count")


def reset_report(spark: SparkSession, database: str) -> DataFrame:
    """Drop and re-create the seven tables, then tell how each table of the database is laid out and how many rows it has.

    Read back from the catalog; a step that fails ends the job.
    """
    rows = []
    for name in tables.reset_warehouse(spark, database):
        table = tables.read_table(spark, database, name)
        columns = [f"{f.name} {f.dataType.simpleString()}" for f in table.schema.fields]
        spec = schemas.SPECS.get(name)
        bucketed = spec is not None and tables.existing_buckets(spark, database, spec) is not None
        rows.append((name, columns, spec.distribute_by if bucketed else None, spec.sort_by if spec else None, table.count()))
    return spark.createDataFrame(rows, "table_name string, column_list array<string>, distributed_by string, sorted_by string, row_count bigint")


def star_rebuild_timing(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Rebuild the star as :func:`load_star_from_landed` does and tell how long each table took, in order."""
    steps = load_star(*_inputs(spark, data_dir), database)
    for s in steps:
        if s["status"] == "failed":
            raise s["error"]
    rows = [(i, s["step"], s["rows_written"], s["seconds"]) for i, s in enumerate(steps, 1)]
    return spark.createDataFrame(rows, "position int, table_name string, row_count bigint, seconds double")


def store_star_with_layout(
    spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE, buckets: int | None = None
) -> DataFrame:
    """Store the star with its layout, then join stored songplays to time.

    Both tables are bucketed on start_time with one bucket count, so the
    sort-merge join reads matching buckets side by side with no exchange.
    """
    load_star_from_landed(spark, data_dir, database, buckets)
    fact = tables.read_table(spark, database, "songplays")
    time = tables.read_table(spark, database, "time")
    joined = fact.hint("merge").join(time, "start_time")
    return joined.select("songplay_id", "start_time", "user_id", "song_id", "hour", "week", "weekday")


def export_star_to_folders(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the fact rows as Parquet under year=YYYY/month=M folders of start_time.

    Rewriting replaces only the partitions written (dynamic partition overwrite).
    Returns one row per written partition with its row count.
    """
    from cadence.session import new_checkpoint_location

    log, catalog = _inputs(spark, data_dir)
    fact = star.build_songplays(log, catalog)
    out = path or new_checkpoint_location(spark, "export_songplays")
    parted = fact.withColumn("year", F.year("start_time")).withColumn("month", F.month("start_time"))
    export_partitioned(parted, out, ["year", "month"])
    back = spark.read.parquet(out)
    return back.groupBy("year", "month").agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        F.col("year").cast("int"), F.col("month").cast("int"), "rows"
    )


def export_partitioned(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` under partition folders, replacing only the partitions present in ``df``.

    Rows are shuffled on the partition columns so that each partition folder
    gets few files; adaptive execution splits a large partition over several tasks.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


# DuckDB statement: the declared-key duplicates of the star tables.
DUPLICATE_KEYS_SQL = f"""
WITH sp AS ({SONGPLAYS_SQL}), u AS ({USERS_SQL}), so AS ({SONGS_SQL}), a AS ({ARTISTS_SQL}), t AS ({TIME_SQL})
SELECT 'songplays' AS table_name, CAST(songplay_id AS VARCHAR) AS key_value, count(*) AS occurrences FROM sp GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'users', CAST(user_id AS VARCHAR), count(*) FROM u GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'songs', song_id, count(*) FROM so GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'artists', artist_id, count(*) FROM a GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'time', strftime(start_time, '%Y-%m-%d %H:%M:%S'), count(*) FROM t GROUP BY 2 HAVING count(*) > 1
"""


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared-key values occurring more than once in each star table."""
    log, catalog = _inputs(spark, data_dir)
    frames = star_frames(log, catalog)
    parts = [checks.duplicate_keys(frames[s.name], s.key[0], s.name) for s in schemas.STAR_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB statement: fact key values without a dimension row.
ORPHAN_KEYS_SQL = f"""
WITH sp AS ({SONGPLAY_ROWS_SQL}), u AS ({USERS_SQL}), so AS ({SONGS_SQL}), a AS ({ARTISTS_SQL}), t AS ({TIME_SQL})
SELECT 'user' AS relationship, CAST(user_id AS VARCHAR) AS key_value, count(*) AS fact_rows FROM sp
    WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM u WHERE user_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'song', song_id, count(*) FROM sp
    WHERE song_id IS NULL OR song_id NOT IN (SELECT song_id FROM so WHERE song_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'artist', artist_id, count(*) FROM sp
    WHERE artist_id IS NULL OR artist_id NOT IN (SELECT artist_id FROM a WHERE artist_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'time', strftime(start_time, '%Y-%m-%d %H:%M:%S'), count(*) FROM sp
    WHERE start_time IS NULL OR start_time NOT IN (SELECT start_time FROM t WHERE start_time IS NOT NULL) GROUP BY 2
"""


def orphan_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose user, song, artist or start time has no dimension row."""
    frames = unnumbered_frames(*_inputs(spark, data_dir))
    edges = [("user", "users", "user_id"), ("song", "songs", "song_id"),
             ("artist", "artists", "artist_id"), ("time", "time", "start_time")]
    parts = [checks.orphan_keys(frames["songplays"], frames[dim], key, key, rel) for rel, dim, key in edges]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB statement: null counts of the required columns in the rows each build would write.
NOT_NULL_VIOLATIONS_SQL = f"""
WITH sp AS ({SONGPLAY_ROWS_SQL}), u AS ({USERS_SQL}), so AS ({SONGS_SQL}), a AS ({ARTISTS_SQL}), t AS ({TIME_SQL}),
c AS (
    SELECT 'songplays' AS table_name, 'start_time' AS column_name, count(*) FILTER (WHERE start_time IS NULL) AS null_rows FROM sp
    UNION ALL SELECT 'songplays', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM sp
    UNION ALL SELECT 'songplays', 'song_id', count(*) FILTER (WHERE song_id IS NULL) FROM sp
    UNION ALL SELECT 'songplays', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM sp
    UNION ALL SELECT 'users', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM u
    UNION ALL SELECT 'songs', 'song_id', count(*) FILTER (WHERE song_id IS NULL) FROM so
    UNION ALL SELECT 'artists', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM a
    UNION ALL SELECT 'time', 'start_time', count(*) FILTER (WHERE start_time IS NULL) FROM t
)
SELECT table_name, column_name, CAST(null_rows AS BIGINT) AS null_rows FROM c WHERE null_rows > 0
"""


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required columns holding nulls in the rows each star build would write."""
    frames = unnumbered_frames(*_inputs(spark, data_dir))
    parts = []
    for spec in schemas.STAR_TABLES:
        required = [c for c in spec.required if c != "songplay_id"]
        parts.append(checks.null_counts(frames[spec.name], required, spec.name))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def star_row_counts(spark: SparkSession, data_dir: str, expected: Mapping[str, int] | None = None) -> DataFrame:
    """Row counts of staging and star tables, compared with expected numbers."""
    log, catalog = _inputs(spark, data_dir)
    frames = {"staging_events": log, "staging_songs": catalog, **unnumbered_frames(log, catalog)}
    return checks.row_counts(frames, expected)


# DuckDB statement: the row counts of staging and star tables.
STAR_ROW_COUNTS_SQL = f"""
SELECT 'staging_events' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(NULL AS BIGINT) AS expected, TRUE AS ok FROM listen_log
UNION ALL SELECT 'staging_songs', count(*), NULL, TRUE FROM song_catalog
UNION ALL SELECT 'songplays', count(*), NULL, TRUE FROM ({SONGPLAY_ROWS_SQL}) x
UNION ALL SELECT 'users', count(*), NULL, TRUE FROM ({USERS_SQL}) x
UNION ALL SELECT 'songs', count(*), NULL, TRUE FROM ({SONGS_SQL}) x
UNION ALL SELECT 'artists', count(*), NULL, TRUE FROM ({ARTISTS_SQL}) x
UNION ALL SELECT 'time', count(*), NULL, TRUE FROM ({TIME_SQL}) x
"""

# DuckDB statement: each fact row with its dimension attributes.
PLAYS_WITH_DIMENSIONS_SQL = f"""
WITH sp AS ({SONGPLAYS_SQL}), u AS ({USERS_SQL}), so AS ({SONGS_SQL}), a AS ({ARTISTS_SQL}), t AS ({TIME_SQL})
SELECT sp.songplay_id, sp.start_time, sp.user_id, sp.level, u.first_name, u.last_name,
    so.title, so.year, so.duration, a.name AS artist_name, a.location AS artist_location, t.hour, t.weekday
FROM sp
LEFT JOIN u ON sp.user_id = u.user_id AND sp.level = u.level
LEFT JOIN so ON sp.song_id = so.song_id
LEFT JOIN a ON sp.artist_id = a.artist_id
LEFT JOIN t ON sp.start_time = t.start_time
"""


def plays_with_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact row left-joined to its user (for the play's level), song, artist and time rows."""
    log, catalog = _inputs(spark, data_dir)
    frames = star_frames(log, catalog)
    return star_join(frames)


#: So many artists at most, those with the most dimension rows, are sent to all tasks of the star join.
MANIFOLD_ARTISTS = 1000


def star_join(frames: Mapping[str, DataFrame]) -> DataFrame:
    """The fact rows with the attributes of every dimension row of their keys.

    Each dimension is joined with one row per key that lists the rows of that
    key, so a fact moves once per dimension however many combinations it has.
    The artists with the most rows are sent to all tasks instead: the many rows
    of a popular one's plays are made where the plays are, not in one task.
    """

    def listed(name: str, keys: dict[str, str], **attributes: str) -> DataFrame:
        row = F.struct(*[F.col(c).alias(a) for a, c in attributes.items()])
        return frames[name].groupBy(*[F.col(c).alias(k) for k, c in keys.items()]).agg(F.collect_list(row).alias(f"_{name}"))

    users = listed("users", {"user_id": "user_id", "level": "level"}, first_name="first_name", last_name="last_name")
    songs = listed("songs", {"song_id": "song_id"}, title="title", year="year", duration="duration")
    artists = listed("artists", {"artist_id": "artist_id"}, artist_name="name", artist_location="location")
    manifold = artists.where(F.size("_artists") > 1).orderBy(F.size("_artists").desc(), "artist_id").limit(MANIFOLD_ARTISTS)

    out = frames["songplays"].select("songplay_id", "start_time", "user_id", "level", "song_id", "artist_id")
    out = out.join(users, ["user_id", "level"], "left").join(songs, "song_id", "left")
    out = out.join(F.broadcast(manifold.withColumnRenamed("_artists", "_manifold")), "artist_id", "left")
    # A play that has its artist already looks for none, under a key of its own.
    own = F.when(F.col("_manifold").isNotNull(), F.array("artist_id", F.col("songplay_id").cast("string")))
    out = out.withColumn("_key", F.coalesce(own, F.array("artist_id")))
    out = out.join(artists.select(F.array("artist_id").alias("_key"), "_artists"), "_key", "left")
    out = out.withColumn("_artists", F.coalesce("_manifold", "_artists"))
    for name in ("users", "songs", "artists"):
        out = out.withColumn(f"_{name}_row", F.explode_outer(f"_{name}")).drop(f"_{name}")
    # The time row is a function of the start time, so it is computed instead of joined.
    return out.select(
        "songplay_id", "start_time", "user_id", "level", "_users_row.*", "_songs_row.*", "_artists_row.*",
        timefmt.extract_hour("start_time").alias("hour"), timefmt.extract_weekday("start_time").alias("weekday"),
    )
