"""Jobs that load raw JSON log and song files into staging, with error
reports, quarantine, drift and audit reports, catalog upserts and the
end-to-end ETL run.

Parsed records are checkpointed to the shared checkpoint folder once, so the
good rows, the error report and the decision to append all come from one
parse of the raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence import schemas
from cadence.operators import behaviour
from cadence.plans import star as star_jobs
from cadence.plans import tables
from cadence.session import ensure_checkpoint_dir
from cadence.sources import json_records as jr
from cadence.sources import landed

ERRORS_TABLE = "load_errors"
QUARANTINE_TABLE = "quarantine_events"

# Declared JSON keys of the raw event and song records.
EVENT_KEYS = tuple(schemas.STAGING_EVENTS.columns)
SONG_KEYS = tuple(schemas.STAGING_SONGS.columns)


class LoadFailed(RuntimeError):
    """A load had more bad records than allowed."""


def event_fields(paths: list[str]) -> list[jr.Field]:
    return jr.fields_by_paths(schemas.STAGING_EVENTS.schema, paths)


def song_fields() -> list[jr.Field]:
    return jr.fields_by_name(schemas.STAGING_SONGS.schema)


def parse_event_lines(lines: DataFrame, paths: list[str]) -> DataFrame:
    """Parsed event records of raw log lines (see :func:`jr.parse_records`)."""
    fields = event_fields(paths)
    return jr.parse_records(jr.records_from_lines(lines), fields)


def parse_song_docs(docs: DataFrame) -> DataFrame:
    """Parsed song records of raw song documents; a broken document is one malformed record."""
    records = jr.records_from_documents(docs)
    return jr.parse_records(records, song_fields(), whole=F.col("file_ok")).drop("file_ok")


def _checkpointed(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _event_paths(spark: SparkSession, data_dir: str) -> list[str]:
    paths = jr.read_paths(landed.log_jsonpaths(spark, data_dir))
    event_fields(paths)  # fails before any record is read if the counts differ
    return paths


def parsed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed raw log records, materialized once in the checkpoint folder.

    Materializing keeps filters on the error list from being pushed into the
    parse, which would repeat the JSON parse for every field.
    """
    lines = landed.incoming_log_lines(spark, data_dir)
    return _checkpointed(parse_event_lines(lines, _event_paths(spark, data_dir)))


def parsed_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed raw song records, materialized once in the checkpoint folder."""
    return _checkpointed(parse_song_docs(landed.incoming_song_docs(spark, data_dir)))


def load_parsed(
    parsed: DataFrame, spec: schemas.TableSpec, database: str, max_errors: int | None = 0
) -> tuple[DataFrame, DataFrame, bool]:
    """Append the good records if the bad ones do not exceed ``max_errors`` (None: any number).

    Returns (good rows, error rows, appended). The error rows of this load
    replace the previous load's in the errors table.
    """
    fields = [jr.Field(f.name, f.dataType, "") for f in spec.schema.fields]
    good = jr.good_rows(parsed, fields)
    errors = jr.error_rows(parsed, spec.name)
    bad = parsed.where(F.size("errors") > 0).count()
    appended = max_errors is None or bad <= max_errors
    if appended:
        tables.append_table(good, spec, database)
    return good, errors, appended


def load_staging_events(
    spark: SparkSession, data_dir: str, database: str = tables.DEFAULT_DATABASE, max_errors: int = 0
) -> DataFrame:
    """Load raw log lines into staging_events by the ordered JSON path list.

    Appends only if bad records do not exceed ``max_errors``; the bad records
    go to the load errors table either way. Returns the good records.
    """
    good, errors, _ = load_parsed(parsed_events(spark, data_dir), schemas.STAGING_EVENTS, database, max_errors)
    _store_errors(errors, database)
    return good


def load_staging_songs(
    spark: SparkSession, data_dir: str, database: str = tables.DEFAULT_DATABASE, max_errors: int = 0
) -> DataFrame:
    """Load raw song documents into staging_songs, keys matched to column names."""
    good, errors, _ = load_parsed(parsed_songs(spark, data_dir), schemas.STAGING_SONGS, database, max_errors)
    _store_errors(errors, database)
    return good


def _store_errors(errors: DataFrame, database: str) -> None:
    tables.replace_rows(errors, database, ERRORS_TABLE)


def load_staging(
    spark: SparkSession, log_path: str, song_path: str, paths: list[str], database: str = "cadence_staging",
    scale: int = 0, max_bytes: int = schemas.MAX_VARCHAR_BYTES, max_errors: int | None = None,
) -> DataFrame:
    """Load raw event files, then song files, into new staging tables, without building the star.

    Numeric columns get ``scale`` fraction digits, and texts may have up to
    ``max_bytes`` bytes; with scale 5 coordinates and durations keep their
    fractions. Bad records are left out and stored in the load errors table with
    the declared type and length of their column; more than ``max_errors`` of
    them in a table end the load. Returns one row per table: files, records,
    loaded and rejected records, the seconds of all loaded songs, and the bytes
    of the longest text.
    """
    from cadence.sources import raw_files

    events, songs = (schemas.with_scale(spec, scale) for spec in schemas.STAGING_TABLES)
    tables.create_database(spark, database)
    tables.drop_tables(spark, database, [events, songs])
    tables.create_tables(spark, database, [events, songs])
    documents = lambda: jr.records_from_documents(raw_files.read_song_files(spark, song_path))
    loads = [
        (events, log_path, lambda: jr.records_from_lines(raw_files.read_log_files(spark, log_path)), jr.fields_by_paths(events.schema, paths), None, "length"),
        (songs, song_path, documents, jr.fields_by_name(songs.schema), F.col("file_ok"), "duration"),
    ]
    told, report = None, None
    for spec, path, records, fields, whole, seconds in loads:
        parsed = _checkpointed(jr.parse_records(records(), fields, max_bytes, whole))
        _, errors, appended = load_parsed(parsed, spec, database, max_errors)
        errors = with_declared_types(errors, fields, max_bytes)
        report = errors if report is None else report.unionByName(errors)
        if not appended:
            _store_errors(report, database)
            raise LoadFailed(f"{spec.name}: more than {max_errors} bad records")
        good = F.size("errors") == 0
        texts = [F.octet_length(f.name) for f in fields if isinstance(f.dtype, T.StringType)]
        row = parsed.agg(
            F.lit(spec.name).alias("table_name"), F.lit(raw_files.count_files(spark, path)).cast("bigint").alias("files"),
            F.count(F.lit(1)).alias("records"), F.count_if(good).alias("loaded"), F.count_if(~good).alias("rejected"),
            F.sum(F.when(good, F.col(seconds))).alias("seconds"), F.max(F.when(good, F.greatest(*texts))).cast("bigint").alias("longest_text"),
        )
        told = row if told is None else told.unionByName(row)
    _store_errors(report, database)
    return told


def with_declared_types(errors: DataFrame, fields: list[jr.Field], max_bytes: int) -> DataFrame:
    """Add what the column of each error was declared as: ``col_type`` and, for texts, ``col_length`` in bytes."""
    is_text = lambda f: isinstance(f.dtype, T.StringType)
    declared = [(f.name, "varchar" if is_text(f) else f.dtype.simpleString(), max_bytes if is_text(f) else None) for f in fields]
    columns = errors.sparkSession.createDataFrame(declared, "colname string, col_type string, col_length int")
    return errors.join(F.broadcast(columns), "colname", "left")


def load_errors_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bad record of the current event and song loads, per field or per record."""
    events = jr.error_rows(parsed_events(spark, data_dir), "staging_events")
    songs = jr.error_rows(parsed_songs(spark, data_dir), "staging_songs")
    return events.unionByName(songs).select(
        "target_table", "filename", "line_number", "colname", "raw_line", "raw_field_value", "err_reason"
    )


def quarantine_split(parsed: DataFrame) -> DataFrame:
    """One row per record: loaded or quarantined, with the first failing reason."""
    status = F.when(F.size("errors") == 0, F.lit("loaded")).otherwise(F.lit("quarantined"))
    return parsed.select(
        F.col("file_path").alias("filename"),
        F.col("line_no").cast("bigint").alias("line_number"),
        status.alias("status"),
        F.when(F.size("errors") > 0, F.col("errors")[0]["err_reason"]).alias("reason"),
        F.col("text").alias("record"),
    )


def quarantine_bad_log_records(
    spark: SparkSession, data_dir: str, database: str = tables.DEFAULT_DATABASE
) -> DataFrame:
    """Load the good log records and quarantine the bad ones; every record lands in one place."""
    parsed = parsed_events(spark, data_dir)
    fields = [jr.Field(f.name, f.dataType, "") for f in schemas.STAGING_EVENTS.schema.fields]
    tables.append_table(jr.good_rows(parsed, fields), schemas.STAGING_EVENTS, database)
    split = quarantine_split(parsed)
    tables.append_rows(split.where(F.col("status") == "quarantined"), database, QUARANTINE_TABLE)
    return split


def key_drift(records: DataFrame, declared: tuple[str, ...]) -> DataFrame:
    """(filename, key, kind, records) for undeclared keys present and declared keys missing."""
    whole = records.where(jr.is_whole_object(F.col("text")))
    keys = whole.select("file_path", F.json_object_keys("text").alias("_keys"))
    decl = F.array(*[F.lit(k) for k in declared])
    extra = keys.select("file_path", F.explode(F.array_except(F.array_distinct("_keys"), decl)).alias("key")).withColumn(
        "kind", F.lit("extra")
    )
    missing = keys.select("file_path", F.explode(F.array_except(decl, "_keys")).alias("key")).withColumn(
        "kind", F.lit("missing")
    )
    return (
        extra.unionByName(missing)
        .groupBy(F.col("file_path").alias("filename"), "key", "kind")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def json_key_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undeclared keys and missing declared keys in incoming event and song records, per file."""
    events = jr.records_from_lines(landed.incoming_log_lines(spark, data_dir))
    songs = jr.records_from_documents(landed.incoming_song_docs(spark, data_dir)).drop("file_ok")
    return key_drift(events, EVENT_KEYS).unionByName(key_drift(songs, SONG_KEYS))


def file_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw file: lines, records, loaded and rejected records, and the ts range of good events."""
    lines = landed.incoming_log_lines(spark, data_dir)
    n_lines = lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_lines"))
    ev = parsed_events(spark, data_dir)
    ev_counts = ev.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.size("errors") == 0).alias("n_loaded"),
        F.count_if(F.size("errors") > 0).alias("n_rejected"),
        F.min(F.when(F.size("errors") == 0, F.col("ts"))).alias("min_ts"),
        F.max(F.when(F.size("errors") == 0, F.col("ts"))).alias("max_ts"),
    )
    logs = n_lines.join(ev_counts, "file_path", "left").select(
        "file_path",
        F.lit("log").alias("kind"),
        "n_lines",
        F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
        F.coalesce("n_loaded", F.lit(0)).cast("bigint").alias("n_loaded"),
        F.coalesce("n_rejected", F.lit(0)).cast("bigint").alias("n_rejected"),
        "min_ts",
        "max_ts",
    )
    docs = landed.incoming_song_docs(spark, data_dir)
    content_lines = F.when(F.col("content") == "", F.lit(0)).otherwise(
        F.size(F.split("content", "\n")) - F.when(F.col("content").endswith("\n"), 1).otherwise(0)
    )
    doc_lines = docs.select("file_path", content_lines.cast("bigint").alias("n_lines"))
    so = _checkpointed(parse_song_docs(docs))
    so_counts = so.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.size("errors") == 0).alias("n_loaded"),
        F.count_if(F.size("errors") > 0).alias("n_rejected"),
    )
    songs = doc_lines.join(so_counts, "file_path", "left").select(
        "file_path",
        F.lit("song").alias("kind"),
        "n_lines",
        F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
        F.coalesce("n_loaded", F.lit(0)).cast("bigint").alias("n_loaded"),
        F.coalesce("n_rejected", F.lit(0)).cast("bigint").alias("n_rejected"),
        F.lit(None).cast("bigint").alias("min_ts"),
        F.lit(None).cast("bigint").alias("max_ts"),
    )
    return logs.unionByName(songs)


def landed_typed_events(lines: DataFrame, paths: list[str]) -> DataFrame:
    """Good raw log records in the landed log's types, with their file path.

    Goodness is judged by the staging types; the values keep the landed types
    (user id as text, lengths as double, integers as bigint).
    """
    landed_fields = jr.fields_by_paths(_landed_struct(), paths)
    parsed = _checkpointed(parse_event_lines(lines, paths))
    good = parsed.where(F.size("errors") == 0).select("file_path", "line_no", "text")
    return jr.parse_records(good, landed_fields).select("file_path", "line_no", *[f.name for f in landed_fields])


def _landed_struct() -> T.StructType:
    return T.StructType(schemas.LANDED_LOG.fields[:18])


def lost_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions whose numbered events have holes, counting landed and good incoming records."""
    incoming = parsed_events(spark, data_dir).where(F.size("errors") == 0)
    return behaviour.missing_events([landed.listen_log(spark, data_dir), incoming])


def redelivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per incoming file: good records, those already in the landed log, and the files holding them.

    The landed log is first cut to the time range of the incoming records
    (two numbers, pushed down to the Parquet scan), then joined on all 18
    columns with null-safe equality.
    """
    paths = _event_paths(spark, data_dir)
    incoming = _checkpointed(landed_typed_events(landed.incoming_log_lines(spark, data_dir), paths))
    lo, hi = incoming.agg(F.min("ts"), F.max("ts")).first()
    log = landed.listen_log(spark, data_dir)
    if lo is not None:
        log = log.where(F.col("ts").between(lo, hi))
    cols = list(schemas.LOG_COLUMNS)
    landed_rows = log.groupBy(*cols).agg(F.array_sort(F.collect_set("source_file")).alias("_files"))
    cond = [incoming[c].eqNullSafe(landed_rows[c]) for c in cols]
    matched = incoming.join(landed_rows, cond, "left").select(incoming["file_path"], "_files")
    # Few different lists of files occur, so they are counted before they are put together.
    lists = matched.groupBy("file_path", "_files").agg(F.count(F.lit(1)).alias("_n"))
    return lists.groupBy("file_path").agg(
        F.sum("_n").alias("records"),
        F.coalesce(F.sum(F.when(F.col("_files").isNotNull(), F.col("_n"))), F.lit(0)).alias("already_landed"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.coalesce("_files", F.array().cast("array<string>")))))).alias(
            "landed_files"
        ),
    )


def merge_song_catalog(catalog: DataFrame, incoming: DataFrame) -> DataFrame:
    """Latest record per song_id: incoming records replace catalog rows.

    The catalog is first reduced to one row per song_id (greatest source_file,
    then greatest full row). Among incoming records the greatest file path wins,
    then the last record in the file. One mergeable max per song_id decides.
    """
    cols = [f.name for f in schemas.LANDED_SONGS.fields]
    base = catalog.select(
        *cols, F.lit(0).alias("_src"), F.col("source_file").alias("_file"), F.lit(0).cast("bigint").alias("_record")
    )
    new = incoming.select(*cols, F.lit(1).alias("_src"), F.col("source_file").alias("_file"), F.col("_record"))
    both = base.unionByName(new)
    rank = F.struct("_src", "_file", "_record", *[F.col(c) for c in cols])
    best = both.groupBy("song_id").agg(F.max(rank).alias("_b"))
    return best.select(
        "song_id", *[F.col(f"_b.{c}").alias(c) for c in cols if c != "song_id"]
    )


def incoming_songs_landed(docs: DataFrame) -> DataFrame:
    """Good incoming song records in the landed catalog's types, with source file and place in it."""
    parsed = _checkpointed(parse_song_docs(docs))
    good = parsed.where(F.size("errors") == 0).select("file_path", "record_no", "text")
    fields = jr.fields_by_name(T.StructType([f for f in schemas.LANDED_SONGS.fields if f.name != "source_file"]))
    return jr.parse_records(good, fields).select(
        *[f.name for f in fields], F.col("file_path").alias("source_file"), F.col("record_no").cast("bigint").alias("_record")
    )


def upsert_song_catalog(spark: SparkSession, data_dir: str, database: str = tables.DEFAULT_DATABASE) -> DataFrame:
    """Merge incoming song files into the catalog, one row per song_id; bad records are left out.

    The merged catalog is written to ``database``.song_catalog (replaced), and
    the bad incoming records to the load errors table.
    """
    docs = landed.incoming_song_docs(spark, data_dir)
    merged = merge_song_catalog(landed.song_catalog(spark, data_dir), incoming_songs_landed(docs))
    out = merged.select("song_id", *[f.name for f in schemas.LANDED_SONGS.fields if f.name != "song_id"])
    tables.replace_rows(out, database, "song_catalog")
    _store_errors(jr.error_rows(_checkpointed(parse_song_docs(docs)), "staging_songs"), database)
    return tables.read_table(spark, database, "song_catalog")


def new_deliveries(arrivals: DataFrame, checkpoint: int = 0) -> DataFrame:
    """Deliveries after ``checkpoint``: load the first delivery of each file, skip repeats.

    The new checkpoint (greatest delivery id of the output) is one number,
    computed by an aggregate and attached as a literal.
    """
    first = arrivals.groupBy("file_path").agg(F.min("delivery_id").alias("_first"))
    new = arrivals.where(F.col("delivery_id") > F.lit(checkpoint)).join(first, "file_path")
    top = new.agg(F.max("delivery_id")).first()[0]
    action = F.when(F.col("delivery_id") == F.col("_first"), F.lit("load")).otherwise(F.lit("skip_repeat"))
    return new.select(
        "delivery_id", "file_path", "kind", F.col("arrived_at").cast("timestamp_ntz").alias("arrived_at"),
        action.alias("action"), F.lit(top).cast("bigint").alias("checkpoint"),
    ).orderBy("arrived_at", "delivery_id")


def load_new_arrivals(spark: SparkSession, data_dir: str, checkpoint: int = 0) -> DataFrame:
    """File deliveries not yet processed since ``checkpoint``, in arrival order."""
    return new_deliveries(landed.file_arrivals(spark, data_dir), checkpoint)


class ArrivalsLedger:
    """Persisted checkpoint of a restartable loader: advanced only after loading."""

    def __init__(self, spark: SparkSession, database: str, name: str = "arrivals_checkpoint"):
        self.spark, self.database, self.name = spark, database, name

    def current(self) -> int:
        top = tables.max_value(self.spark, self.database, self.name, "checkpoint")
        return int(top or 0)

    def commit(self, checkpoint: int) -> None:
        tables.create_database(self.spark, self.database)
        row = self.spark.createDataFrame([(int(checkpoint),)], "checkpoint bigint")
        tables.append_rows(row, self.database, self.name)


def run_etl(
    spark: SparkSession,
    data_dir: str,
    database: str = "cadence_etl",
    max_errors: int = 0,
    on_failure: str = "raise",
) -> DataFrame:
    """Load the landed raw lines and song files into staging, then fill the star.

    See :func:`run_etl_on`; the raw inputs are the ``incoming_log_lines`` and
    ``incoming_song_docs`` tables of ``data_dir``.
    """
    return run_etl_on(
        spark,
        landed.incoming_log_lines(spark, data_dir),
        landed.incoming_song_docs(spark, data_dir),
        _event_paths(spark, data_dir),
        database,
        max_errors,
        on_failure,
    )


def etl_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole job and tell how each step ended, also after a failure."""
    return run_etl(spark, data_dir, on_failure="report")


def run_etl_from_files(
    spark: SparkSession,
    log_path: str,
    song_path: str,
    paths: list[str],
    database: str = "cadence_etl",
    max_errors: int = 0,
    on_failure: str = "raise",
) -> DataFrame:
    """The whole job over raw JSON files in storage (nested folders included); raises if a step fails."""
    from cadence.sources import raw_files

    return run_etl_on(
        spark,
        raw_files.read_log_files(spark, log_path),
        raw_files.read_song_files(spark, song_path),
        paths,
        database,
        max_errors,
        on_failure,
    )


def run_etl_on(
    spark: SparkSession,
    lines: DataFrame,
    docs: DataFrame,
    paths: list[str],
    database: str,
    max_errors: int = 0,
    on_failure: str = "raise",
) -> DataFrame:
    """Load raw event and song records into staging, then fill the five star tables; stop at the first failure.

    Steps: load_events, load_songs, songplays, users, songs, artists, time.
    Finished steps stay written; later steps are skipped. A failed load
    writes its error report. Appends go to existing tables, so a second run
    without a reset doubles every table, ids continuing after the largest one.
    A failure ends in an error that names the step, or with ``on_failure``
    'report' in the same result as a full run: (step, status, rows_written).
    """
    if on_failure not in ("raise", "report"):
        raise ValueError(f"on_failure must be 'raise' or 'report', not {on_failure!r}")
    event_fields(paths)
    steps: list[dict] = []
    tables.create_tables(spark, database, schemas.ALL_TABLES)
    loads = [
        ("load_events", lambda: _checkpointed(parse_event_lines(lines, paths)), schemas.STAGING_EVENTS),
        ("load_songs", lambda: _checkpointed(parse_song_docs(docs)), schemas.STAGING_SONGS),
    ]
    for step, parse, spec in loads:
        if steps and steps[-1]["status"] != "ok":
            steps.append({"step": step, "status": "skipped", "rows_written": 0})
            continue
        try:
            good, errors, appended = load_parsed(parse(), spec, database, max_errors)
            if appended:
                steps.append({"step": step, "status": "ok", "rows_written": good.count()})
            else:
                _store_errors(errors, database)
                steps.append({"step": step, "status": "failed", "rows_written": 0,
                              "error": LoadFailed(f"{spec.name}: too many bad records")})
        except Exception as exc:
            steps.append({"step": step, "status": "failed", "rows_written": 0, "error": exc})
    if all(s["status"] == "ok" for s in steps):
        events = tables.read_table(spark, database, "staging_events")
        songs = tables.read_table(spark, database, "staging_songs")
        star_jobs.load_star(events, songs, database, mode="append", steps=steps)
    else:
        steps.extend({"step": s, "status": "skipped", "rows_written": 0} for s in star_jobs.STAR_STEPS)
    failed = [s for s in steps if s["status"] == "failed"]
    if failed and on_failure == "raise":
        raise star_jobs.StepFailed(failed[0]["step"], failed[0]["error"])
    rows = [(s["step"], s["status"], int(s["rows_written"])) for s in steps]
    return spark.createDataFrame(rows, "step string, status string, rows_written bigint")


LOG_TABLE = "listen_log"
LEDGER_TABLE = "listen_log_files"


def incremental_log_load(
    spark: SparkSession, database: str, lines: DataFrame, paths: list[str],
    target: str = LOG_TABLE, ledger: str = LEDGER_TABLE,
) -> DataFrame:
    """Append new good log records to the landed log table; safe to stop and rerun.

    Files named in the ledger are skipped. The good records of the other files
    (in landed types, one row per distinct record, ``source_file`` the least
    file holding it) are anti-joined with the stored log on all 18 columns,
    null-safe, after cutting the stored log to the records' time range; without
    such records the stored log is not read. The
    remaining rows are appended, then the files are recorded in the ledger. A
    run stopped between the two steps finds its rows already stored and
    appends nothing twice.
    """
    tables.create_database(spark, database)
    log_name, ledger_name = tables.qualified(database, target), tables.qualified(database, ledger)
    if not spark.catalog.tableExists(f"{database}.{ledger}"):
        tables.replace_rows(spark.createDataFrame([], "file_path string"), database, ledger)
    done = spark.table(ledger_name)
    fresh = lines.join(done, "file_path", "left_anti")
    records = landed_typed_events(fresh, paths)
    cols = list(schemas.LOG_COLUMNS)
    distinct = records.groupBy(*cols).agg(F.min("file_path").alias("source_file"))
    distinct = _checkpointed(distinct)
    found, lo, hi = distinct.agg(F.count(F.lit(1)), F.min("ts"), F.max("ts")).first()
    if found:
        stored = spark.table(log_name)
        if lo is not None:
            stored = stored.where(F.col("ts").between(lo, hi) | F.col("ts").isNull())
        stored = stored.select(*cols)
        cond = [distinct[c].eqNullSafe(stored[c]) for c in cols]
        new_rows = _checkpointed(distinct.join(stored, cond, "left_anti"))
        new_rows.select(*schemas.LANDED_LOG.names).write.insertInto(log_name)
    fresh.select("file_path").distinct().write.insertInto(ledger_name)
    spark.catalog.refreshTable(f"{database}.{target}")
    return spark.table(log_name)
