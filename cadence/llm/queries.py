"""Jobs of ``(spark, data_dir)`` that apply one operator each to a whole table and summarise its output per row."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import bpe, centroids, decontaminate, language, lexical_search, near_duplicate, packing, private, quality, repeats, tokenbin, warc
from cadence.session import new_checkpoint_location

TOKENIZER = "byte_bpe_50k.json"
VOCABULARY_SIZE = 50257
#: Words within which all distinct words of a benchmark item count as a near match, whatever their order.
NEAR_SPAN = 100


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level BPE vocabulary in the tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.quality_verdicts(_table(spark, data_dir, "documents"), ["doc_id"])


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, whether that is 5 % or more, and the items that occur with their words in any order."""
    found = decontaminate.find_overlaps(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), span=NEAR_SPAN)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, run: total + run[1] - run[0])
    return found.withColumn("n_hit", n_hit).select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"), F.array_sort("near_items").alias("near_items"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = docs.select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language.learn_languages(docs.where(~F.col("held_out")))
    return language.detect_languages(docs, model, ["doc_id", "held_out"]).select("doc_id", "held_out", "lang_pred", "score", "languages")


def document_token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    tokenizer = tokenizer_file(tokenizer_dir)
    tokens = bpe.encode(_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer)
    return bpe.decode(tokens, tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_token_file(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as packed token ids, then give the place and checksum of each as read back."""
    path = new_checkpoint_location(spark, "token_ids")
    tokenbin.write_token_ids(_table(spark, data_dir, "documents"), path, tokenizer_file(tokenizer_dir), VOCABULARY_SIZE)
    return tokenbin.token_checksums(spark, path)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data or secrets."""
    found = private.find_private(_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == private.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(k) for k in ("email", "ip", "card", "phone")],
        F.sha2(private.span_list(F.col("base")).cast("binary"), 256).alias("base_sha256"), private.span_list(F.col("spans")).alias("spans"),
    )


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives, then list their records as read back."""
    path = new_checkpoint_location(spark, "archives")
    pages = _table(spark, data_dir, "pages")
    warc.write_pages(pages, path)
    return warc.page_records(warc.read_records(spark, path), pages.schema["page_id"].dataType.simpleString())


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to."""
    return near_duplicate.near_duplicate_classes(_table(spark, data_dir, "documents"), ["doc_id"]).drop("row")


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur more than once."""
    found = repeats.remove_repeats(_table(spark, data_dir, "documents"), ["doc_id"])
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by their words."""
    return lexical_search.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector of 64 components, with how far its cluster and all clusters spread."""
    found = centroids.cluster_vectors(_table(spark, data_dir, "embeddings"), dimensions=64)
    spread = {r.cluster: r.inertia for r in found.members.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids.tolist()]
    rows = [(i, spread.get(i, 0), sum(spread.values()), digest) for i, digest in enumerate(digests)]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    members = found.members.withColumnRenamed("id", "vec_id")
    return members.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every document, or piece of a long one, in training sequences of 1024 tokens."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file(tokenizer_dir))
    return pieces.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
