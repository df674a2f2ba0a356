"""Removing the personal data of users who left, while their rows stay countable."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions import text
from cadence.operators.identity import with_identity

CANCELLED_PAGE = "Cancellation Confirmation"
PERSONAL_COLUMNS = ("firstName", "lastName", "gender", "location", "registration", "userAgent")


def pseudonyms(user_ids: DataFrame, used: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(key, lookup): a way to a new number for each distinct user id, without storing which user got which.

    ``lookup`` holds (_hash, pseudonym): the hash of a user id and a random key,
    and a negative number that no id in ``used`` is written as. ``key`` is one
    row with the random key, which lives in memory only; once it is gone, a
    hash says nothing about the user. Both inputs have the column ``userId``.
    """
    spark = user_ids.sparkSession
    key = F.broadcast(spark.createDataFrame([(secrets.token_hex(32),)], "_key string"))
    hashes = with_identity(user_ids.distinct().crossJoin(key).select(keyed_hash()), "_nth", ["_hash"])
    taken = used.select(text.user_id_int("userId").cast("bigint").alias("number")).where("number < 0").distinct()
    wanted = hashes.count()
    free = spark.range(1, wanted + taken.count() + 1).select((-F.col("id")).alias("number")).join(taken, "number", "left_anti")
    free = with_identity(free.withColumn("_size", -F.col("number")), "_nth", ["_size"]).where(F.col("_nth") < wanted)
    return key, hashes.join(free, "_nth").select("_hash", F.col("number").cast("int").cast("string").alias("pseudonym"))


def keyed_hash():
    return F.sha2(F.concat_ws(":", "_key", "userId").cast("binary"), 256).alias("_hash")


def erase_users(log: DataFrame, page: str = CANCELLED_PAGE) -> DataFrame:
    """The log with the personal data of users who visited ``page`` removed and their ids replaced.

    Rows without a user id belong to such a user if their session has a row of
    theirs; they lose their personal data too. Every other value and the number
    of rows stay.
    """
    known = text.known_user("userId")
    gone = log.where(known & (F.col("page") == page)).select("userId").distinct()
    key, lookup = pseudonyms(gone, log.select("userId").distinct())
    renamed = gone.crossJoin(key).select("userId", keyed_hash()).join(lookup, "_hash").select(F.col("userId").alias("_user"), "pseudonym")
    sessions = log.join(gone, "userId", "left_semi").where(F.col("sessionId").isNotNull()).select(F.col("sessionId").alias("_session")).distinct()
    guest = F.coalesce(~known, F.lit(True))
    told = log.join(renamed, F.col("userId") == F.col("_user"), "left").join(sessions, guest & (F.col("sessionId") == F.col("_session")), "left")
    theirs = F.col("_user").isNotNull() | F.col("_session").isNotNull()
    changed = {c: F.when(~theirs, F.col(c)) for c in PERSONAL_COLUMNS} | {"userId": F.coalesce("pseudonym", "userId")}
    return told.select(*[changed.get(c, F.col(c)).alias(c) for c in log.columns])

