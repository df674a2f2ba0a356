"""Removal of long passages that occur more than once, byte by byte.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts
anywhere else in the corpus. Suffixes are compared by prefix doubling: they
are ranked by a short prefix, and the pairs of ranks at growing offsets give
the ranks of ever longer prefixes, until a suffix is unique or its prefix is
long enough.

Ranking every byte position would move many times the corpus in each round.
The first round therefore ranks one position out of about seventy. In each
string of LENGTH bytes, the ``GRAM`` bytes with the least hash are its anchor,
so equal strings have equal anchors at equal places. Consecutive starts that
share an anchor are a block.

1. Spark ranks the blocks by their anchors' bytes. Blocks with a unique anchor
   drop out; in most corpora these are nearly all.
2. Blocks are ranked by their whole text. Where all blocks of an anchor have
   equals, every start in them is repeated.
3. What is left are the edges of repeated passages. Their texts are brought
   together by anchor, and prefix doubling decides on each single start.
   Anchors with very many different texts are ranked by Spark instead of in
   one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.llm.textbuf import ByteHash, Slice, slices
from cadence.session import ensure_checkpoint_dir

LENGTH = 200
GRAM = 56
WINDOW = LENGTH - GRAM + 1
#: Prefix lengths in the last step: each round doubles them.
FIRST = 25
#: Different texts of one anchor that a task compares by itself.
CELL = 20_000


def blocks(part: Slice) -> tuple[np.ndarray, ...]:
    """(document, first start, number of starts, starts that it stands for, anchor hash, text hash) of each block of the slice."""
    hashes = ByteHash(part.data)
    grams = hashes.windows(GRAM)
    n = grams.size - WINDOW + 1
    none = np.zeros(0, np.int64)
    if n <= 0:
        return none, none, none, none, none, none
    # The low bits hold the position, so that a minimum tells its place and of equal ones the leftmost wins.
    # Their number is fixed: equal passages then have equal anchors, however long the texts around them are.
    bits = np.uint64(31)
    placed = (grams >> bits << bits) | np.arange(grams.size, dtype=np.uint64)
    padded = np.concatenate([placed, np.full(-placed.size % WINDOW, ~np.uint64(0))]).reshape(-1, WINDOW)
    before = np.minimum.accumulate(padded, axis=1).ravel()
    after = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(after[:n], before[WINDOW - 1 : WINDOW - 1 + n]) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    size = np.diff(part.offsets)
    doc = np.repeat(np.arange(part.rows), size)[:n]
    valid = np.arange(n) + LENGTH <= part.offsets[doc + 1]
    start, doc, anchor = np.flatnonzero(valid), doc[valid], anchor[valid]
    if not start.size:
        return none, none, none, none, none, none
    new = np.ones(start.size, bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, start.size))
    begin, doc, gram = start[first], doc[first], grams[anchor[first]]
    name = hashes.spans(begin, begin + count + LENGTH - 1)
    # Text that repeats itself at once gives equal blocks in a row: the second stands for the rest.
    same = np.zeros(first.size, bool)
    same[1:] = (gram[1:] == gram[:-1]) & (name[1:] == name[:-1]) & (doc[1:] == doc[:-1])
    stay = ~same
    stay[1:] |= ~same[:-1]
    stay = np.flatnonzero(stay)
    return doc[stay], begin[stay] - part.offsets[doc[stay]], count[stay], np.add.reduceat(count, stay), gram[stay].view(np.int64), name[stay].view(np.int64)


def repeated_starts(texts: list[bytes]) -> list[np.ndarray]:
    """For each text, whether the LENGTH bytes at each of its starts also begin another start of any text."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    room = np.repeat(ends, [len(t) for t in texts]) - np.arange(data.size)
    rank = np.full(data.size, -1, np.int64)
    own = ByteHash(data).windows(FIRST)
    rank[: own.size] = np.unique(own, return_inverse=True)[1]
    width = FIRST
    while width < LENGTH:
        # A start whose prefix or its continuation is unique is unique.
        rank[room < width] = -1
        at = np.flatnonzero((rank >= 0) & (room >= 2 * width))
        at = at[rank[at + width] >= 0]
        _, new, times = np.unique((rank[at] << 32) | rank[at + width], return_inverse=True, return_counts=True)
        rank = np.full(data.size, -1, np.int64)
        rank[at] = np.where(times[new] > 1, new, -1) if width * 2 < LENGTH else new
        width *= 2
    starts = [slice(e - len(t), e - LENGTH + 1) for t, e in zip(texts, ends, strict=True)]
    counted = np.concatenate([rank[s] for s in starts])
    times = np.bincount(counted[counted >= 0], minlength=1)
    return [(rank[s] >= 0) & (times[rank[s]] > 1) for s in starts]


def _blocks_of(docs: DataFrame) -> DataFrame:
    """The blocks of every (key, text); at and count place them in their text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                doc, at, count, reach, anchor, name = blocks(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor, pa.int64()), pa.array(name, pa.int64()), batch.column(0).take(pa.array(doc + part.first)), pa.array(at.astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(reach.astype(np.int32))],
                    names=["anchor", "name", "key", "at", "count", "reach"],
                )

    return docs.select("key", "text").mapInArrow(run, "anchor long, name long, key binary, at int, count int, reach int")


def _packed(docs: DataFrame) -> DataFrame:
    """The last column, ``text``, compressed, with its length before it: the joins move hardly anything but texts."""
    source = docs.select(*docs.columns[:-1], F.length("text").alias("size"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=1)
        for batch in batches:
            texts = [codec.compress(t.as_buffer(), asbytes=True) for t in batch.columns[-1]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.binary())], names=batch.schema.names)

    return source.mapInArrow(run, source.schema)


def _unpacked(size: pa.Scalar, text: pa.Scalar) -> pa.Buffer:
    return pa.Codec("zstd").decompress(text.as_buffer(), size.as_py()) if size.as_py() else pa.py_buffer(b"")


def _contexts(docs: DataFrame, edges: DataFrame) -> DataFrame:
    """The texts of blocks: edges has key and an array ``blocks`` of (anchor, at, count, alone, wide). Copies of a text may give some twice."""
    source = _packed(docs.select("key", "text")).join(edges, "key").select("key", "blocks", "size", "text")
    schema = "anchor long, wide boolean, key binary, at int, alone boolean, context binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for key, found, size, text in zip(*batch.columns, strict=True):
                key = key.as_py()
                if key == last:  # copies follow each other
                    continue
                last, data, found = key, _unpacked(size, text), found.as_py()
                yield pa.RecordBatch.from_pydict({
                    "anchor": pa.array([b["anchor"] for b in found], pa.int64()), "wide": pa.array([b["wide"] for b in found], pa.bool_()),
                    "key": pa.array([key] * len(found), pa.binary()), "at": pa.array([b["at"] for b in found], pa.int32()), "alone": pa.array([b["alone"] for b in found], pa.bool_()),
                    "context": pa.array([data[b["at"] : b["at"] + b["count"] + LENGTH - 1].to_pybytes() for b in found], pa.binary()),
                })

    return source.mapInArrow(run, schema)


SPANS = "key binary, start int, end int"


def _runs(key: bytes, at: int, repeated: np.ndarray) -> Iterator[tuple[bytes, int, int]]:
    edge = np.flatnonzero(np.diff(np.concatenate([[0], repeated.astype(np.int8), [0]])))
    for a, b in edge.reshape(-1, 2).tolist():
        yield key, at + a, at + b + LENGTH - 1


def _compare(contexts: DataFrame) -> DataFrame:
    """Repeated spans of blocks that stand alone, comparing all texts of an anchor in one task."""

    def finish(held: list[tuple]) -> pa.RecordBatch:
        held = list({(h[1], h[2]): h for h in held}.values())
        found = repeated_starts([h[4] for h in held])
        rows = [r for h, own in zip(held, found, strict=True) if h[3] and own.any() for r in _runs(h[1], h[2], own)]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate((pa.binary(), pa.int32(), pa.int32()))], names=["key", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if size > 1 << 20 and held[-1][0] != row[0]:  # whole anchors at a time
                    yield finish(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[4])
        if held:
            yield finish(held)

    placed = contexts.repartition("anchor").sortWithinPartitions("anchor").select("anchor", "key", "at", "alone", "context")
    return placed.mapInArrow(run, SPANS)


def _rank_in_spark(contexts: DataFrame) -> DataFrame:
    """As ``_compare``, for anchors with too many texts for one task: each start is a row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                names = ByteHash(np.frombuffer(batch.column(3)[row].as_buffer(), np.uint8)).windows(LENGTH).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column(0)[row].as_py()] * names.size, pa.binary()), pa.array((batch.column(1)[row].as_py() + np.arange(names.size)).astype(np.int32)), pa.array([batch.column(2)[row].as_py()] * names.size), pa.array(names)],
                    names=["key", "start", "alone", "name"],
                )

    starts = contexts.dropDuplicates(["key", "at"]).select("key", "at", "alone", "context").mapInArrow(run, "key binary, start int, alone boolean, name long")
    twice = starts.groupBy("name").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("name")
    return starts.where("alone").join(twice, "name").select("key", "start", (F.col("start") + LENGTH).alias("end"))


def find_repeats(docs: DataFrame, cell: int = CELL) -> DataFrame:
    """(key, start, end) spans of repeated strings for the texts of (key, text); equal texts must have equal keys, once for each row."""
    ensure_checkpoint_dir(docs.sparkSession)
    same = Window.partitionBy("anchor")
    every = _blocks_of(docs).withColumns({"n": F.count(F.lit(1)).over(same), "mixed": F.min("name").over(same) != F.max("name").over(same)})
    found = every.where("n > 1").drop("n").checkpoint()
    variants = found.where("mixed").groupBy("anchor", "name").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "at", "count")).alias("one"))
    variants = variants.checkpoint()
    again = variants.where("n > 1").select("anchor", "name")
    settled = found.where("not mixed").select("key", "at", "reach").unionByName(found.where("mixed").join(again, ["anchor", "name"], "left_semi").select("key", "at", "reach"))
    spans = settled.select("key", F.col("at").alias("start"), (F.col("at") + F.col("reach") + LENGTH - 1).alias("end"))

    open_anchors = variants.groupBy("anchor").agg(F.min("n").alias("least"), (F.count(F.lit(1)) > cell).alias("wide")).where("least = 1").drop("least")
    edges = variants.join(open_anchors, "anchor").select("one.key", F.struct("anchor", "one.at", "one.count", (F.col("n") == 1).alias("alone"), "wide").alias("block"))
    contexts = _contexts(docs, edges.groupBy("key").agg(F.collect_list("block").alias("blocks"))).checkpoint()
    return spans.unionByName(_compare(contexts.where("not wide"))).unionByName(_rank_in_spark(contexts.where("wide")))


def remove_repeats(docs: DataFrame, keep: list[str], text: str = "text", cell: int = CELL) -> DataFrame:
    """The columns ``keep`` of every row, then n_bytes, n_removed, n_spans and ``kept``, the bytes that are left.

    Texts count as UTF-8 and null as empty. Strings are judged on the input:
    of several copies, none stays. Cuts may fall inside a character, so
    ``kept`` is binary. Repeated rows are copies of each other.
    """
    kept = [f"k{i}" for i in range(len(keep))]
    source = docs.select(*[F.col(f"`{c}`").alias(k) for c, k in zip(keep, kept, strict=True)], F.coalesce(F.col(f"`{text}`").cast("binary"), F.lit(b"")).alias("text"))
    source = source.select(*kept, F.unhex(F.md5("text")).alias("key"), "text")
    spans = find_repeats(source.select("key", "text"), cell).distinct().groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    told = _packed(source).join(spans, "key", "left").select(*kept, "spans", "size", "text")
    schema = T.StructType(told.schema.fields[: len(keep)]).add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary")

    def cut(spans: pa.Scalar, data: pa.Buffer) -> tuple[int, int, int, bytes]:
        left, removed, at, runs = [], 0, 0, 0
        if spans.is_valid:
            starts, ends = (spans.values.field(i).to_numpy() for i in range(2))
            reach = np.maximum.accumulate(ends)
            first = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
            for a, b in zip(starts[first].tolist(), reach[np.append(first[1:], starts.size) - 1].tolist(), strict=True):
                left.append(data[at:a].to_pybytes())
                removed, at, runs = removed + b - a, b, runs + 1
        return data.size, removed, runs, b"".join([*left, data[at:].to_pybytes()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                rows = [cut(spans, _unpacked(size, text)) for spans, size, text in zip(*part.columns[len(keep) :], strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], *[pa.array([r[j] for r in rows], k) for j, k in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary()))]], names=schema.names)

    return told.mapInArrow(run, schema).toDF(*keep, "n_bytes", "n_removed", "n_spans", "kept")
