"""Packing documents into training sequences of a fixed number of tokens.

How documents share sequences depends on their lengths alone, and a piece of a
document has one of at most ``capacity`` lengths. So the plan is made for the
counts of the lengths, however many documents there are: a list of stretches,
each of which says that the documents of one length with these numbers go to
those sequences. The documents then look their places up.

Documents above a third of the capacity come first. At most two of them fit
into one sequence; they are matched greedily, the longest with the longest
that fits beside it. Shorter documents follow, longest first, each into the
sequence whose gap it fills best.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.text_encoder import text_encoder
from cadence.session import new_checkpoint_location


#: The numbers of earlier pieces are sent to every task up to this many of them (64 MB), joined by shuffling beyond.
SENT = 8_000_000


class Stretch(NamedTuple):
    """Documents ``first``, ``first + 1``, ... (``count`` of them) of one length, ``each`` to a sequence from ``sequence`` on, at ``offset``."""

    length: int
    first: int
    count: int
    sequence: int
    each: int
    offset: int


class _Plan:
    """Stretches so far and the sequences that still have a gap, in ranges of equal gaps."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.stretches: list[Stretch] = []
        self.sequences = 0
        self._placed: dict[int, int] = {}
        self._gaps: list[tuple[int, int, int]] = []  # (gap, first sequence, number of sequences), in order

    def open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def leave(self, gap: int, sequence: int, count: int) -> None:
        if gap and count:
            insort(self._gaps, (gap, sequence, count))

    def place(self, length: int, count: int, sequence: int, each: int, offset: int) -> None:
        first = self._placed.get(length, 0)
        self._placed[length] = first + count
        self.stretches.append(Stretch(length, first, count, sequence, each, offset))

    def best_fit(self, length: int, count: int) -> None:
        """Put documents of one length where the least is left over; new sequences are opened when no gap is wide enough."""
        while count:
            at = bisect_left(self._gaps, (length, -1, -1))
            if at < len(self._gaps):
                gap, sequence, free = self._gaps.pop(at)
            else:
                gap = self.capacity
                free = -(-count // (gap // length))
                sequence = self.open(free)
            # A sequence that fits best for one document of this length does so for the next, too, until it is full.
            each = gap // length
            full = min(free, count // each)
            if full:
                self.place(length, full * each, sequence, each, self.capacity - gap)
                self.leave(gap - each * length, sequence, full)
                count -= full * each
            if full < free:
                if count:
                    self.place(length, count, sequence + full, each, self.capacity - gap)
                    self.leave(gap - count * length, sequence + full, 1)
                    full, count = full + 1, 0
                self.leave(gap, sequence + full, free - full)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Stretch]:
    """Where the documents go, given how many there are of each length from 1 to ``capacity``."""
    plan = _Plan(capacity)
    large = sorted(length for length, n in counts.items() if n and 3 * length > capacity)
    left = {length: counts[length] for length in large}
    while large:
        longest = large[-1]
        partner = bisect_left(large, capacity - longest + 1) - 1
        if partner >= 0 and large[partner] == longest and left[longest] == 1:
            partner -= 1
        other = large[partner] if partner >= 0 else 0
        together = left[longest] // 2 if other == longest else min(left[longest], left[other]) if other else left[longest]
        sequence = plan.open(together)
        plan.place(longest, together, sequence, 1, 0)
        left[longest] -= together
        if other:
            plan.place(other, together, sequence, 1, longest)
            left[other] -= together
        plan.leave(capacity - longest - other, sequence, together)
        if other and not left[other]:
            del large[partner]
        if other != longest and not left[longest]:
            large.pop()
    for length in sorted((x for x, n in counts.items() if n and 3 * x <= capacity), reverse=True):
        plan.best_fit(length, counts[length])
    return plan.stretches


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """(doc_id, piece, start, length, ids, sequence_id, offset): the tokens of all documents and their places in sequences.

    A document is the ids of its whole text, then ``end_id``; a null or empty
    text has ``end_id`` only. One that is longer than ``capacity`` is cut into
    pieces from its end, so that all but the first have ``capacity`` tokens;
    ``start`` counts the tokens before a piece. ``ids`` holds 4 bytes for each
    id, lowest first. Sequences are numbered from 0 and filled from offset 0
    without gaps. Every row is a document of its own, also if its id or text
    occurs again; other columns are ignored. An empty table gives no rows.
    """
    spark = docs.sparkSession
    path = new_checkpoint_location(spark, "token_pieces")
    _pieces(docs.select(F.col(f"`{doc_id}`").alias("doc"), F.col(f"`{text}`").alias("text")), tokenizer_file, capacity, end_id).write.parquet(path)
    pieces = spark.read.parquet(path)

    # Number the pieces of each length through all parts: those of earlier parts, then the number within the part.
    counts = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    by_length = F.map_from_entries(F.collect_list(F.struct("length", "earlier")))
    parts = counts.withColumn("earlier", earlier).groupBy("part").agg(by_length.alias("m"))
    parts = parts.select("part", F.transform(F.sequence(F.lit(1), F.lit(capacity)), lambda n: F.col("m")[n]).alias("earlier"))

    if ((counts.agg(F.max("part")).first()[0] or 0) + 1) * capacity <= SENT:
        parts = F.broadcast(parts)

    totals = counts.groupBy("length").agg(F.sum("n").alias("n")).collect()  # at most one row for each length
    stretches = plan_sequences({r.length: r.n for r in totals}, capacity)
    plan = spark.createDataFrame(stretches, "length int, first long, count long, sequence long, each long, offset long")
    plan = plan.groupBy("length").agg(F.collect_list(F.struct("first", "count", "sequence", "each", "offset")).alias("stretches"))

    number = F.element_at("earlier", F.col("length")) + F.col("nth")
    own = F.filter("stretches", lambda s: (s["first"] <= F.col("number")) & (F.col("number") < s["first"] + s["count"]))[0]
    placed = pieces.join(parts, "part").withColumn("number", number).join(F.broadcast(plan), "length").withColumn("own", own)
    return placed.select(
        F.col("doc").alias(doc_id), "piece", "start", "length", "ids",
        F.expr("own.sequence + (number - own.first) div own.each").alias("sequence_id"),
        F.expr("own.offset + (number - own.first) % own.each * length").alias("offset"),
    )


def sequences(pieces: DataFrame) -> DataFrame:
    """(sequence_id, ids): the tokens of every sequence in one value, from the pieces of ``pack_documents``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    whole = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return pieces.groupBy("sequence_id").agg(whole.alias("ids"))


def _pieces(source: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """The pieces of every document, numbered within their task among those of the same length."""
    doc_type = source.schema["doc"].dataType.simpleString()
    kinds = [pa.int32(), None, pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
    names = ["part", "doc", "piece", "start", "length", "nth", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = text_encoder(tokenizer_file), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                some = batch.slice(at, 1024)
                rows: list[tuple] = []
                for row, text in enumerate(some.column(1).to_pylist()):
                    ids = encoder.encode(text or "").astype("<u4", copy=False).tobytes() + end
                    size = len(ids) // 4
                    start, stop = 0, (size - 1) % capacity + 1
                    piece = 0
                    while start < size:
                        rows.append((part, row, piece, start, stop - start, int(seen[stop - start]), ids[4 * start : 4 * stop]))
                        seen[stop - start] += 1
                        start, stop, piece = stop, stop + capacity, piece + 1
                columns = list(zip(*rows, strict=True))
                docs = some.column(0).take(pa.array(columns[1]))
                yield pa.RecordBatch.from_arrays([docs if kind is None else pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names=names)

    return source.mapInArrow(run, f"part int, doc {doc_type}, piece int, start long, length int, nth long, ids binary")
