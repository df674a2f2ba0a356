"""Catalog tables with their declared schema and storage layout.

Tables live in one Spark database. Fact and time tables are bucketed on
``start_time`` with the same bucket count, so joining them needs no exchange;
every star table is sorted by its key inside its files, so Parquet min/max
statistics let range filters skip row groups.

Every table, and every new version of one, has a folder of its own. A
replacement is written whole and then the table is pointed to its folder, so
a build that stops anywhere leaves the previous or the new contents, and
folders left by earlier sessions are never in the way. Replaced folders stay
for readers that still use them; storage rules may expire them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence import schemas
from cadence.operators.checks import enforce_not_null
from cadence.schemas import TableSpec
from cadence.session import warehouse_dir

DEFAULT_DATABASE = "cadence_star"


def default_buckets(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def qualified(db: str, name: str) -> str:
    return f"`{db}`.`{name}`"


def create_database(spark: SparkSession, db: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")


def new_location(spark: SparkSession, db: str, name: str) -> str:
    """A folder that no table has used, in the warehouse."""
    return f"{warehouse_dir(spark).rstrip('/')}/{db}.db/{name}-{uuid.uuid4().hex}"


def table_ddl(spec: TableSpec, db: str, buckets: int, location: str, name: str | None = None) -> str:
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields)
    ddl = f"CREATE TABLE IF NOT EXISTS {qualified(db, name or spec.name)} ({cols}) USING parquet"
    if spec.distribute_by:
        ddl += f" CLUSTERED BY (`{spec.distribute_by}`) SORTED BY (`{spec.sort_by}`) INTO {buckets} BUCKETS"
    return f"{ddl} LOCATION '{location}'"


def create_tables(
    spark: SparkSession, db: str, specs: Iterable[TableSpec] = schemas.ALL_TABLES, buckets: int | None = None
) -> None:
    """Create the typed tables that are absent."""
    create_database(spark, db)
    n = buckets or default_buckets(spark)
    for spec in specs:
        spark.sql(table_ddl(spec, db, n, new_location(spark, db, spec.name)))


def drop_tables(spark: SparkSession, db: str, specs: Iterable[TableSpec] = schemas.ALL_TABLES) -> None:
    """Drop the tables that are present."""
    for spec in specs:
        spark.sql(f"DROP TABLE IF EXISTS {qualified(db, spec.name)}")


def reset_warehouse(spark: SparkSession, db: str, buckets: int | None = None) -> list[str]:
    """Drop and re-create the seven tables, empty and with their layout; list what exists."""
    drop_tables(spark, db)
    create_tables(spark, db, buckets=buckets)
    return list_tables(spark, db)


def list_tables(spark: SparkSession, db: str) -> list[str]:
    """Distinct names of the permanent tables in ``db``."""
    return sorted({t.name for t in spark.catalog.listTables(db) if not t.isTemporary})


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the table's columns in declared order, cast to declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def laid_out(df: DataFrame, spec: TableSpec, buckets: int) -> DataFrame:
    """Arrange rows for the table's layout before a write.

    Bucketed tables are hash-partitioned on the bucket column with the bucket
    count, which is the bucket function, so each task writes one file per
    bucket; the write sorts it. Rows that are partitioned so already don't move.
    Other tables are range-partitioned on the sort key so that each file covers
    one key range.
    """
    if spec.distribute_by:
        return df.repartition(buckets, spec.distribute_by)
    if spec.sort_by:
        return df.repartitionByRange(spec.sort_by).sortWithinPartitions(spec.sort_by)
    return df


def prepared(df: DataFrame, spec: TableSpec, buckets: int) -> DataFrame:
    return enforce_not_null(laid_out(conform(df, spec), spec, buckets), spec.required, spec.name)


def append_table(df: DataFrame, spec: TableSpec, db: str, buckets: int | None = None) -> None:
    """Append rows; the table is created with its layout if absent.

    A NOT NULL violation fails the write inside its tasks and nothing is appended.
    """
    spark = df.sparkSession
    n = buckets or existing_buckets(spark, db, spec) or default_buckets(spark)
    create_tables(spark, db, [spec], n)
    prepared(df, spec, n).write.insertInto(qualified(db, spec.name))


def replace_table(df: DataFrame, spec: TableSpec, db: str, buckets: int | None = None) -> None:
    """Replace a table's contents; on failure the previous contents stay."""
    spark = df.sparkSession
    n = buckets or default_buckets(spark)
    create_database(spark, db)
    location = new_location(spark, db, spec.name)
    side = f"{spec.name}__{uuid.uuid4().hex}"
    spark.sql(table_ddl(spec, db, n, location, name=side))
    try:
        prepared(df, spec, n).write.insertInto(qualified(db, side))
    finally:
        spark.sql(f"DROP TABLE {qualified(db, side)}")  # its folder stays
    if existing_buckets(spark, db, spec) not in (None, n):
        spark.sql(f"DROP TABLE {qualified(db, spec.name)}")
    spark.sql(table_ddl(spec, db, n, location))
    point_table(spark, db, spec.name, location)


def point_table(spark: SparkSession, db: str, name: str, location: str) -> None:
    spark.sql(f"ALTER TABLE {qualified(db, name)} SET LOCATION '{location}'")
    spark.catalog.refreshTable(f"{db}.{name}")


def replace_rows(df: DataFrame, db: str, name: str) -> None:
    """Replace the contents of a table without a declared layout; it is created with the columns of ``df``."""
    spark = df.sparkSession
    create_database(spark, db)
    location = new_location(spark, db, name)
    df.write.parquet(location)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified(db, name)} USING parquet LOCATION '{location}'")
    point_table(spark, db, name, location)


def append_rows(df: DataFrame, db: str, name: str) -> None:
    """Append to a table without a declared layout; it is created if absent."""
    if df.sparkSession.catalog.tableExists(f"{db}.{name}"):
        df.write.mode("append").saveAsTable(qualified(db, name))
    else:
        replace_rows(df, db, name)


def existing_buckets(spark: SparkSession, db: str, spec: TableSpec) -> int | None:
    if not spec.distribute_by or not spark.catalog.tableExists(f"{db}.{spec.name}"):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(db, spec.name)}").collect()
    for r in rows:
        if r[0] == "Num Buckets":
            return int(r[1])
    return None


def read_table(spark: SparkSession, db: str, name: str) -> DataFrame:
    return spark.table(qualified(db, name))


def max_value(spark: SparkSession, db: str, name: str, column: str) -> int | None:
    """Greatest value of a column, or None when the table is absent or empty."""
    if not spark.catalog.tableExists(f"{db}.{name}"):
        return None
    return read_table(spark, db, name).agg(F.max(column)).first()[0]
