"""Documents that share most of their word sequences.

Two documents are linked if the Jaccard similarity of their sets of five-word
shingles is 0.8 or more. Documents with equal sets are one class from the
start, whatever their number, and only one of them is compared.

1. Each set gets a MinHash signature. Sets that agree in a band of it share a
   bucket, and the least set of the bucket labels it; a pair that shares a
   bucket shares a label.
2. The sets of a label are compared in one place, or in cells of bounded size
   if there are many. Signatures are compared a few values at a time. A pair is
   dropped as soon as the posterior probability that it reaches the threshold
   falls below a tolerance. The pairs that are left are verified on their sets.
3. A cell reports the number of links of each document and one group for each
   connected lot, not the pairs, so its output is no longer than its input.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.llm.textbuf import ByteHash, Slice, mix, shingles, slices, words
from cadence.operators.graph import incidence_components
from cadence.session import ensure_checkpoint_dir

WIDTH = 5
BANDS, BAND_ROWS = 24, 4
HASHES = BANDS * BAND_ROWS
#: Documents described at a time: their numbers have 16 bits beside the shingles.
DOCS = 1 << 16
#: Sets compared with each other in one cell.
CELL = 512
#: Signature values compared between two looks at the posterior.
LOOK = 16

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(1, 1 << 62, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = np.uint64(32)


def shingle_sets(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """(shingle, document) of the distinct shingles, by document; a shorter text is one shingle. Shingles are 48-bit hashes."""
    start, end, doc = words(part)
    hashes = ByteHash(part.data).spans(start, end)
    found, owner = shingles(hashes, doc, WIDTH)
    counts = np.bincount(doc, minlength=part.rows)
    first = np.cumsum(counts) - counts
    short = np.flatnonzero((counts > 0) & (counts < WIDTH))
    if short.size:
        whole = np.array([mix(np.bitwise_xor.reduce(hashes[first[d] : first[d] + counts[d]] * _FACTORS[: counts[d]], keepdims=True))[0] for d in short])
        found, owner = np.concatenate([found, whole]), np.concatenate([owner, short])
    packed = np.unique((owner.astype(np.uint64) << np.uint64(48)) | (found >> np.uint64(16)))
    return packed & np.uint64((1 << 48) - 1), (packed >> np.uint64(48)).astype(np.int64)


def describe(part: Slice) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(key, size, signature) of each document's set, the sets themselves and where they begin; no words: a set of none."""
    found, owner = shingle_sets(part)
    sizes = np.bincount(owner, minlength=part.rows)
    first = np.concatenate([[0], np.cumsum(sizes)])
    signature = np.full((part.rows, HASHES), 0xFFFFFFFF, np.uint32)
    sums = np.zeros((part.rows, 2), np.uint64)
    filled = np.flatnonzero(sizes)
    if filled.size:
        begin = first[filled]
        spread = mix(found.copy())
        sums[filled, 0] = np.add.reduceat(spread, begin)
        sums[filled, 1] = np.add.reduceat(mix(spread ^ _FACTORS[0]), begin)
        for i, factor in enumerate(_FACTORS):
            signature[filled, i] = np.minimum.reduceat(((spread * factor) >> _SHIFT).astype(np.uint32), begin)
    return [row.tobytes() for row in sums], sizes, signature, found, first


def _described(docs: DataFrame, with_sets: bool) -> DataFrame:
    """The columns before ``text``, which comes last, then key, size and signature of the text's set, and the set if asked for."""
    others = docs.columns[:-1]
    schema = T.StructType(docs.schema.fields[:-1]).add("key", "binary").add("size", "long").add("signature", "binary")
    schema = schema.add("shingles", "binary") if with_sets else schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, DOCS) for b in batches for at in range(0, b.num_rows, DOCS)):
            for part in slices(batch.column(len(others))):
                keys, sizes, signature, found, first = describe(part)
                columns = [c.slice(part.first, part.rows) for c in batch.columns[:-1]]
                columns += [pa.array(keys, pa.binary()), pa.array(sizes.astype(np.int64)), pa.array([s.tobytes() for s in signature], pa.binary())]
                if with_sets:
                    columns.append(pa.array([found[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.mapInArrow(run, schema)


def least_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """For each number of compared values, the fewest matches with which a pair stays.

    With a uniform prior, the similarity of a pair with m matches in n values
    has a beta posterior, and the probability that it reaches the threshold is
    that of at most m successes in n + 1 trials.
    """
    out = {}
    for n in range(LOOK, HASHES + 1, LOOK):
        total = 0.0
        for m in range(n + 1):
            total += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
            if total >= tolerance:
                out[n] = m
                break
    return out


def compare_cell(
    label: bytes, sides: np.ndarray | None, signatures: np.ndarray, labels: list[list[bytes]], sets: list[np.ndarray], threshold: float, needed: dict[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """(links, least linked member) of each set of a cell; with sides, only sets of different sides are compared."""
    n = len(sets)
    a, b = np.triu_indices(n, 1)
    if sides is not None:
        cross = sides[a] != sides[b]
        a, b = a[cross], b[cross]
    matches = np.zeros(a.size, np.int64)
    for seen, least in needed.items():
        for i in range(seen - LOOK, seen):
            matches += signatures[a, i] == signatures[b, i]
        stay = matches >= least
        a, b, matches = a[stay], b[stay], matches[stay]
    several = np.array([len(x) > 1 for x in labels])
    if several.any() and a.size:  # a pair that shares several labels is counted under the least
        other = [set(x) for x in labels]
        ok = np.ones(a.size, bool)
        both = np.flatnonzero(several[a] & several[b])
        ok[both] = [min(other[i] & other[j]) == label for i, j in zip(a[both].tolist(), b[both].tolist(), strict=True)]
        a, b = a[ok], b[ok]
    links, root = np.zeros(n, np.int64), np.arange(n)
    if not a.size:
        return links, root
    local = np.unique(np.concatenate(sets), return_inverse=True)[1]
    size = np.array([s.size for s in sets])
    first = np.cumsum(size) - size
    member = np.zeros(local.max() + 1, bool)
    for i in np.unique(a):
        others = b[a == i]
        own = local[first[i] : first[i] + size[i]]
        member[own] = True
        at = np.repeat(first[others] - (np.cumsum(size[others]) - size[others]), size[others]) + np.arange(size[others].sum())
        common = np.add.reduceat(member[local[at]].astype(np.int64), np.cumsum(size[others]) - size[others])
        member[own] = False
        linked = others[common >= threshold * (size[i] + size[others] - common) - 1e-9]
        links[i] += linked.size
        links[linked] += 1
        if linked.size:
            joined = np.unique(root[np.append(linked, i)])
            root[np.isin(root, joined)] = joined[0]
    return links, root


def _compare(cells: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """(s, v, links) for each linked set of each cell; sets that share s are connected."""
    needed = least_matches(threshold, tolerance)

    def finish(rows: list[tuple]) -> pa.RecordBatch:
        keys = [r[4] for r in rows]
        links, root = compare_cell(
            rows[0][0], np.array([r[3] for r in rows]) if rows[0][1] != rows[0][2] else None, np.stack([np.frombuffer(r[5], np.uint32) for r in rows]), [r[6] for r in rows], [np.frombuffer(r[7], np.uint64) for r in rows], threshold, needed
        )
        some = np.flatnonzero(links)
        return pa.RecordBatch.from_arrays(
            [pa.array([keys[root[i]] for i in some], pa.binary()), pa.array([keys[i] for i in some], pa.binary()), pa.array(links[some])], names=["s", "v", "links"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if held and held[0][:3] != row[:3]:
                    yield finish(held)
                    held = []
                held.append(row)
        if held:
            yield finish(held)

    placed = cells.repartition("label", "low", "high").sortWithinPartitions("label", "low", "high")
    return placed.select("label", "low", "high", "side", "key", "signature", "labels", "shingles").mapInArrow(run, "s binary, v binary, links long")


def near_duplicate_classes(docs: DataFrame, keep: list[str], text: str = "text", threshold: float = 0.8, tolerance: float = 1e-6) -> DataFrame:
    """The columns ``keep`` of every row, then class_id, n_links, n_copies and ``row``, a number for each row.

    ``class_id`` is equal for documents that are connected by links;
    ``n_links`` counts the other distinct sets that are similar enough, and
    ``n_copies`` the other rows with the same set. Texts without words (null,
    empty or blank) are copies of each other.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    kept = [f"k{i}" for i in range(len(keep))]
    source = docs.select(*[F.col(f"`{c}`").alias(k) for c, k in zip(keep, kept, strict=True)], F.col(f"`{text}`").alias("text"))
    source = source.select(*kept, F.xxhash64(*kept, "text").alias("row"), "text")
    own = _described(source, with_sets=False).checkpoint()
    distinct = own.groupBy("key").agg(F.first("signature").alias("signature"), F.min("row").alias("row"), F.max("size").alias("size"), (F.count(F.lit(1)) - 1).alias("n_copies"))
    bands = distinct.where("size > 0").select(
        "key", "row", F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.xxhash64(b, F.substring("signature", b * 4 * BAND_ROWS + 1, F.lit(4 * BAND_ROWS))))).alias("bucket")
    )
    shared = bands.groupBy("bucket").agg(F.min("key").alias("label"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    labelled = bands.join(shared, "bucket").groupBy("key", "label").agg(F.min("row").alias("row")).checkpoint()

    # The row numbers only choose which texts to read again; keys are worked out anew, so a chance agreement of two row numbers does no harm.
    wanted = labelled.select("row").distinct()
    sets = _described(source.join(wanted, "row", "left_semi").select("text"), with_sets=True).dropDuplicates(["key"])
    sizes = labelled.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / CELL).cast("int").alias("blocks"))
    labels = labelled.groupBy("key").agg(F.collect_set("label").alias("labels"))
    members = labelled.select("key", "label").join(sizes, "label").join(labels, "key").join(sets, "key")
    side = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    cells = members.withColumn("side", side).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")})
    linked = _compare(cells, threshold, tolerance).checkpoint()

    classes = incidence_components(linked.select("s", "v")).select(F.col("v").alias("key"), "component")
    links = linked.groupBy(F.col("v").alias("key")).agg(F.sum("links").alias("n_links"))
    told = distinct.select("key", "n_copies").join(classes, "key", "left").join(links, "key", "left")
    told = told.select("key", F.hex(F.coalesce("component", "key")).alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies")
    return own.join(told, "key").select(*[F.col(k).alias(c) for k, c in zip(kept, keep, strict=True)], "class_id", "n_links", "n_copies", "row")
