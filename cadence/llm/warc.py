"""Web archives (WARC) written and read as splittable text, with verified record boundaries.

Writing: a record is one string, and the archive's record end is the line
separator of Spark's text writer, so archives are written by any number of
tasks to any storage that Spark can reach.

Reading: files are split at ``<record end>WARC/1.0``. Such a place is only a
candidate: a page may hold those bytes itself. Each task gives, for each
candidate, the offset at which its successor must begin by its own length.
Candidates that follow each other without a gap form a run inside one split.
From the run at the start of each file, pointer jumping marks the runs that
the chain reaches, in as many rounds as the logarithm of the number of runs.
What the chain doesn't reach lies inside a payload and is no record.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.session import ensure_checkpoint_dir, new_checkpoint_location

VERSION = "WARC/1.0\r\n"
RECORD_END = "\r\n\r\n"
SEPARATOR = RECORD_END + VERSION
IDENTICAL = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def _urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.url_encode(page_id.cast("string")), F.lit("")), F.lit(">"))


def write_pages(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html", date: str = "1970-01-01T00:00:00Z", revisit_bytes: int = 1000) -> None:
    """Write a record for every row; its payload is the page in UTF-8 (null: empty).

    Of rows with equal payloads of at least ``revisit_bytes`` bytes, that with
    the largest id is a response and the others are revisits that refer to it.
    Rows that share the largest id are all responses, and so are rows without
    an id if none of the equal ones has one. ``date`` is the date of the crawl.
    """
    rows = pages.select(F.col(f"`{page_id}`").alias("id"), F.col(f"`{url}`").alias("url"), F.coalesce(F.col(f"`{html}`"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary"))).withColumn("size", F.octet_length("html"))
    equal = rows.where(F.col("size") >= revisit_bytes).groupBy("digest").agg(F.max("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    # Stored first, so that Spark knows its size and needn't move the pages if it is small.
    stored = new_checkpoint_location(pages.sparkSession, "equal_pages")
    equal.write.parquet(stored)
    equal = pages.sparkSession.read.parquet(stored)
    rows = rows.join(equal, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    field = lambda name, value: F.coalesce(F.concat(F.lit(name + ": "), value, F.lit("\r\n")), F.lit(""))
    record = F.concat(
        F.lit(VERSION), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")), field("WARC-Record-ID", _urn(F.col("id"))), field("WARC-Date", F.lit(date)),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " ")), field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        field("WARC-Refers-To", F.when(revisit, _urn(F.col("first")))), field("WARC-Profile", F.when(revisit, IDENTICAL)), field("WARC-Payload-Length", F.when(revisit, F.col("size").cast("string"))),
        field("Content-Type", F.lit("text/html; charset=utf-8")), F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("size")).cast("string"), F.lit("\r\n\r\n"),
        F.when(revisit, "").otherwise(F.col("html")),
    )
    rows.select(record.alias("value")).write.option("lineSep", RECORD_END).text(path)


_BLANK = re.compile(rb"\r\n\r\n")
_LENGTH = re.compile(rb"^content-length:[ \t]*([0-9]+)[ \t]*\r?$", re.IGNORECASE | re.MULTILINE)

PIECE = "file string, split long, at long, size long, run long, next long, head string, payload_bytes long, payload_digest string"


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The files cut at every candidate boundary; (file, split) tells where a piece was read."""
    text = spark.read.option("lineSep", SEPARATOR).text(path)
    return text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), F.col("value").cast("binary").alias("value"))


def _candidates(pieces: DataFrame, raw: bool = False) -> DataFrame:
    """One row for each piece, with offsets counted from the first piece of its split.

    ``next``: where the successor must begin, null if the piece doesn't begin
    like a record. ``run``: the first piece of an unbroken chain that ends here.
    The payload is digested if the piece holds all of it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, at, chain, expected = None, 0, 0, None
        for batch in batches:
            out = []
            for file, split, value in zip(*[batch.column(i) for i in range(3)], strict=True):
                here = (file.as_py(), split.as_py())
                if here != place:
                    place, at, expected = here, 0, None
                data = memoryview(value.as_buffer() or b"")
                size = len(data) + len(SEPARATOR)
                blank = _BLANK.search(data)
                top = blank.start() if blank else len(data)  # the header's end is taken for a boundary if the content begins like a record
                found = _LENGTH.search(data, 0, top)
                row = [*here, at, size, at, None, None, None, None]
                if found:
                    begin, length = top + 4, int(found[1])
                    row[5] = at + begin + length + len(SEPARATOR)
                    row[6] = bytes(data[:top]).decode("utf-8", "replace")
                    if len(data) - begin in (length, length + len(RECORD_END)):
                        row[7:] = length, hashlib.sha1(data[begin : begin + length]).hexdigest()
                    if expected == at:
                        row[4] = chain
                chain, expected = row[4], row[5]
                at += size
                out.append([*row, bytes(data)] if raw else row)
            columns = list(zip(*out, strict=True)) if out else [[] for _ in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    names = [c.split(" ")[0] for c in PIECE.split(", ")] + ["value"] * raw
    kinds = [pa.string() if c.endswith("string") else pa.int64() for c in PIECE.split(", ")] + [pa.binary()] * raw
    return pieces.mapInArrow(run, PIECE + ", value binary" * raw)


def _reached(pieces: DataFrame) -> DataFrame:
    """(file, split, run, entry): runs on the chain from the start of their file, and where it enters them."""
    key = ["file", "split", "run"]
    runs = pieces.where(F.col("next").isNotNull()).groupBy(*key).agg(F.max("next").alias("next"))
    heads = pieces.where(F.col("next").isNotNull()).select("file", F.col("at").alias("next"), F.struct("split", "run").alias("to"), F.col("at").alias("entry"))
    jumps = runs.join(heads, ["file", "next"]).select("file", F.struct("split", "run").alias("from"), "to", "entry").checkpoint()
    reached = pieces.where((F.col("at") == 0) & F.col("next").isNotNull()).select("file", F.struct("split", "run").alias("to"), F.lit(0).cast("long").alias("entry")).checkpoint()
    while True:
        step = jumps.select("file", F.col("from").alias("to"), F.col("to").alias("_to"), F.col("entry").alias("_entry"))
        more = reached.join(step, ["file", "to"]).select("file", F.col("_to").alias("to"), F.col("_entry").alias("entry")).checkpoint()
        if more.isEmpty():
            return reached.select("file", "to.split", "to.run", "entry")
        reached = reached.unionByName(more).checkpoint()
        jumps = jumps.join(step, ["file", "to"]).select("file", "from", F.col("_to").alias("to"), F.col("_entry").alias("entry")).checkpoint()


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """(file, position, head, payload_bytes, payload_digest) of every record of uncompressed archives.

    ``head`` holds the record's header lines, ``payload_digest`` the SHA-1 of
    its content in lower-case hex. Bytes that look like a record but lie inside
    another one's content are not reported. Files that don't begin with a
    record have none.
    """
    ensure_checkpoint_dir(spark)
    found = _candidates(_pieces(spark, path)).checkpoint()
    splits = found.groupBy("file", "split").agg(F.sum("size").alias("size"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    base = splits.select("file", "split", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base"))
    placed = found.join(base, ["file", "split"]).withColumns({c: F.col(c) + F.col("base") for c in ("at", "run", "next")}).drop("base").checkpoint()
    told = placed.join(_reached(placed), ["file", "split", "run"], "left").withColumn("record", F.col("at") >= F.col("entry")).drop("entry")
    whole = told.where(F.col("record") & F.col("payload_digest").isNotNull())
    columns = ["file", F.col("at").alias("position"), "head", "payload_bytes", "payload_digest"]
    broken = told.where(F.col("record") & F.col("payload_digest").isNull())
    if broken.isEmpty():
        return whole.select(*columns)
    return whole.select(*columns).unionByName(_joined(spark, path, told, base).select(*columns))


def _joined(spark: SparkSession, path: str, told: DataFrame, base: DataFrame) -> DataFrame:
    """Records whose content holds candidate boundaries, put together from their pieces."""
    parts = told.where(~F.coalesce("record", F.lit(False)) | F.col("payload_digest").isNull())
    so_far = Window.partitionBy("file").orderBy("at")
    owner = F.last(F.when(F.col("record"), F.struct("at", "next", "head")), ignorenulls=True).over(so_far)
    parts = parts.select("file", "split", "at", owner.alias("owner")).where(F.col("at") < F.col("owner.next"))
    raw = _candidates(_pieces(spark, path), raw=True).select("file", "split", "at", "value").join(base, ["file", "split"])
    raw = raw.select("file", "split", (F.col("at") + F.col("base")).alias("at"), F.decode("value", "ISO-8859-1").alias("value"))
    whole = parts.join(raw, ["file", "split", "at"]).groupBy("file", "owner").agg(F.sort_array(F.collect_list(F.struct("at", "value")))["value"].alias("values"))
    begin = F.octet_length("owner.head") + len(RECORD_END)
    length = F.col("owner.next") - F.col("owner.at") - begin - len(SEPARATOR)
    # One character for each byte, so that places in the text are places in the file.
    content = F.encode(F.substr(F.array_join("values", SEPARATOR), (begin + 1).cast("int"), length.cast("int")), "ISO-8859-1")
    return whole.select("file", F.col("owner.at").alias("at"), F.col("owner.head").alias("head"), length.alias("payload_bytes"), F.sha1(content).alias("payload_digest"))


def header(name: str) -> Column:
    """A header field of a record, null if it has none."""
    value = F.regexp_extract("head", rf"(?im)^{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return F.when(value != "", value)


def page_records(records: DataFrame, id_type: str = "bigint") -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of records made by ``write_pages``."""
    page = lambda name: F.url_decode(F.regexp_extract(header(name), "^<urn:page:(.*)>$", 1))
    number = lambda c: F.when(c != "", c).cast(id_type)
    revisit = header("WARC-Type") == "revisit"
    return records.select(
        number(page("WARC-Record-ID")).alias("page_id"),
        F.when(revisit, header("WARC-Payload-Length").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.regexp_replace(header("WARC-Payload-Digest"), "^sha1:", "")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        header("WARC-Type").alias("record_type"), F.when(revisit, number(page("WARC-Refers-To"))).alias("refers_to"),
    )
