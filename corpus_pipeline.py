"""From raw documents to token ids: the steps that prepare a training corpus.

Each stage takes the documents that the one before it wrote and decides on all
of them. Decisions about single rows are joined back through a row number
made from the document's id and text; the sets of affected rows are stored
first, so that Spark knows their size and sends small ones to the documents
instead of moving the texts.

Documents have the columns doc_id, text, lang, source and n_chars, and may have
others of any name, which every stage passes on. Any value may be null: a null
text counts as an empty one and stays null. An empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import bpe, decontaminate, near_duplicate, private, quality
from cadence.llm.queries import tokenizer_file
from cadence.session import new_checkpoint_location

ROW = "_document_row"

#: Bytes of documents that go to a Python worker at a time, unless the session sets its own limit.
#: An executor holds several copies of a batch for each of its workers, and Spark's default of 64 MB fills it.
BATCH_BYTES = 8 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def any_columns(stage: Stage) -> Stage:
    """Lets a stage see plain names for further columns, and gives them back afterwards.

    One that has the name of a column that the stage adds gets ``_of_document`` at its end.
    """

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if spark.conf.get(BATCH_SETTING, None) is None:
            spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
        names = {f"further_{i}": c for i, c in enumerate(docs.columns) if c not in COLUMNS}
        plain = {c: name for name, c in names.items()}
        out = stage(spark, docs.toDF(*[plain.get(c, c) for c in docs.columns]), sf_dir)
        added = {c.lower() for c in out.columns if c not in names}
        back = {name: f"{c}_of_document" if c.lower() in added else c for name, c in names.items()}
        return out.toDF(*[back.get(c, c) for c in out.columns])

    return run


def _numbered(docs: DataFrame) -> DataFrame:
    """Equal ids and texts give equal numbers of 64 bits, which keeps the sets of affected rows small."""
    return docs.withColumn(ROW, F.xxhash64("doc_id", "text"))


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = new_checkpoint_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@any_columns
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of poor quality; repeated rows are judged each."""
    return quality.keep_good(docs)


@any_columns
def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each class of near-duplicates; of repeated rows one stays."""
    rows = _numbered(docs)
    classes = near_duplicate.near_duplicate_classes(rows, ["doc_id", ROW]).drop("row")
    least = classes.groupBy("class_id").agg(F.min(F.struct("doc_id", ROW)).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    spare = _stored(classes.join(least, "class_id").groupBy(ROW).agg(F.max(F.col(f"first.{ROW}") == F.col(ROW)).alias("first"), F.count(F.lit(1)).alias("n")).where("not first or n > 1"), "spare_copies")
    # A row that occurs several times and is the first of its class stays once.
    repeated = rows.join(spare.where("first").select(ROW), ROW, "left_semi").dropDuplicates([ROW])
    return rows.join(spare.select(ROW), ROW, "left_anti").unionByName(repeated).select(*docs.columns)


@any_columns
def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark phrases make up 5 % or more."""
    rows = _numbered(docs)
    found = decontaminate.find_overlaps(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), doc_id=ROW)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, run: total + run[1] - run[0])
    bad = _stored(found.where((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).select(F.col("id").alias(ROW)).distinct(), "contaminated")
    return rows.join(bad, ROW, "left_anti").select(*docs.columns)


@any_columns
def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets by the names of their kinds."""
    rows = _numbered(docs)
    spans = private.find_private(rows, doc_id=ROW).where(F.size("spans") > 0).select(F.col("doc_id").alias(ROW), F.col("spans").alias("_spans")).dropDuplicates([ROW])
    told = rows.join(_stored(spans, "private_spans"), ROW, "left")
    clean = told.withColumn("text", F.when(F.col("_spans").isNotNull(), private.redact(F.col("text"), F.col("_spans"))).otherwise(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


@any_columns
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace texts by token ids; ``exact`` tells whether the ids decode to the text again."""
    tokenizer = tokenizer_file()
    digest = lambda: F.xxhash64(F.coalesce("text", F.lit("")))
    tokens = bpe.encode(docs.withColumn("_digest", digest()), tokenizer)
    return bpe.decode(tokens, tokenizer).withColumn("exact", digest() == F.col("_digest")).drop("_digest", "text")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", redact_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written and read again before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = _stored(stage(spark, docs, sf_dir), "pipeline_" + name.replace(" ", "_"))
    return docs
