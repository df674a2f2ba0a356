"""Ranked search of a whole corpus for a set of queries, one group of terms after the other.

The terms of the queries are owned by a few stages, from rare to common terms.
Queries travel in bundles. A bundle has sparse accumulators, the scores so far
of the documents that hold some of its terms, and is sent through the stages in
turn: each stage brings the accumulators together with the postings of its own
terms and adds their contributions. All contributions are integers, so their
order never changes a score.

A bundle meets the corpus in groups of documents, so neither a frequent term
nor a bundle gathers in one task. Between stages an accumulator is put down once
the terms still to come can't lift its document above the ``k``-th best of its
group; this never changes a result, because the document could not be among
the best.

Rare terms first means that little is carried: most postings belong to the
last stage, which gives the best documents of each group right away.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.llm.decontaminate import terms as words_of
from cadence.llm.textbuf import slices
from cadence.session import ensure_checkpoint_dir

#: Words of queries looked for in one pass over the corpus; more queries take more passes.
PASS_WORDS = 1_000_000
#: A bundle has at most this many queries.
BUNDLE = 256
#: A group of documents is closed when it has this many documents or postings.
GROUP_DOCS = 4096
GROUP_POSTINGS = 1 << 20
#: Shares of all postings at which a new stage begins.
STAGES = (1 / 32, 1 / 4)

#: A term's part of a score is below this, times its weight, however often it occurs.
PART_LIMIT = 1_000_000


@dataclass
class Bundle:
    """Some queries by number: (term, query, repeats) triples in order of term, with the terms' weights."""

    term: np.ndarray
    query: np.ndarray
    repeats: np.ndarray

    def matrix(self, terms: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(place in ``terms``, queries, repeats) of each of the terms that the bundle has."""
        first = np.searchsorted(self.term, terms, side="left")
        last = np.searchsorted(self.term, terms, side="right")
        for i in np.flatnonzero(last > first):
            yield int(i), self.query[first[i] : last[i]], self.repeats[first[i] : last[i]]


def rank_documents(
    docs: DataFrame, queries: DataFrame, doc_id: str = "doc_id", text: str = "text",
    query_id: str = "item_id", query_text: str = "text", k: int = 20,
) -> DataFrame:
    """(query_id, rank, doc_id, score) of the ``k`` best documents of each query, if their scores are above 0.

    Terms are runs of ASCII letters, digits and non-ASCII characters; A-Z count
    as a-z. Equal scores are ordered by ``doc_id`` (nulls first). A null or empty
    text has no terms: such a document is never found, such a query finds
    nothing. Every row is a document or query of its own, also if its id or text
    occurs again. Other columns are ignored. Either table may be empty.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    source = docs.select(F.col(f"`{doc_id}`").alias("doc"), F.col(f"`{text}`").alias("text"))
    asked = queries.select(F.col(f"`{query_id}`").alias("id"), F.col(f"`{query_text}`").alias("text"))
    found = None
    for ids, numbers in _passes(asked):
        more = _one_pass(source, asked.schema["id"].dataType, ids, numbers, k)
        found = more if found is None else found.unionByName(more)
    if found is None:
        schema = T.StructType([T.StructField("id", asked.schema["id"].dataType), T.StructField("rank", T.IntegerType()), T.StructField("doc", source.schema["doc"].dataType), T.StructField("score", T.LongType())])
        found = spark.createDataFrame([], schema)
    return found.select(F.col("id").alias(query_id), "rank", F.col("doc").alias(doc_id), "score")


def _passes(asked: DataFrame) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and term hashes of the queries that have terms, about PASS_WORDS words at a time."""
    ids: list = []
    found: list[np.ndarray] = []
    size = 0
    for row in asked.toLocalIterator():
        own = words_of(next(slices(pa.array([row.text], pa.string()))))[0]
        if own.size:
            ids.append(row.id)
            found.append(own)
            size += own.size
        if size >= PASS_WORDS:
            yield ids, found
            ids, found, size = [], [], 0
    if ids:
        yield ids, found


def _one_pass(source: DataFrame, id_type: T.DataType, ids: list, hashes: list[np.ndarray], k: int) -> DataFrame:
    spark = source.sparkSession
    vocabulary = np.unique(np.concatenate(hashes))
    postings = _postings(source, vocabulary).withColumn("group", F.monotonically_increasing_id()).checkpoint()
    totals = postings.agg(F.sum("n_docs").alias("docs"), F.sum("n_words").alias("words")).first()
    n_docs, n_words = totals.docs or 0, totals.words or 0
    frequency = _document_frequencies(postings, vocabulary.size)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in frequency], np.int64)
    order = np.argsort(frequency, kind="stable")
    reached = np.cumsum(frequency[order]) - frequency[order]
    owner = np.zeros(vocabulary.size, np.int64)
    owner[order] = np.searchsorted(np.array(STAGES) * max(int(frequency.sum()), 1), reached, side="right")

    bundles = []
    for first in range(0, len(ids), BUNDLE):
        some = [np.unique(np.searchsorted(vocabulary, x), return_counts=True) for x in hashes[first : first + BUNDLE]]
        term = np.concatenate([t for t, _ in some])
        query = np.repeat(np.arange(len(some)), [t.size for t, _ in some])
        by_term = np.lexsort((query, term))
        bundles.append(Bundle(term[by_term], query[by_term], np.concatenate([n for _, n in some])[by_term]))
    shared = spark.sparkContext.broadcast((bundles, weights, owner))

    doc_type = source.schema["doc"].dataType
    carried = spark.createDataFrame([], "group long, bundle int, queries binary, places binary, scores binary")
    for stage in range(len(STAGES)):
        owned = _owned(postings, shared, stage, n_docs, n_words, doc_type, last=False)
        carried = carried.groupBy("group", "bundle").cogroup(owned.groupBy("group", "bundle")).applyInArrow(_carry_on(shared, stage, k), carried.schema)
    owned = _owned(postings, shared, len(STAGES), n_docs, n_words, doc_type, last=True)
    best = carried.groupBy("group", "bundle").cogroup(owned.groupBy("group", "bundle")).applyInArrow(
        _best(shared, k),
        T.StructType([T.StructField("query", T.LongType()), T.StructField("doc", doc_type), T.StructField("score", T.LongType())]),
    )
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc"))).where(F.col("rank") <= k)
    names = spark.createDataFrame(list(enumerate(ids)), T.StructType([T.StructField("query", T.LongType()), T.StructField("id", id_type)]))
    return ranked.join(F.broadcast(names), "query").select("id", "rank", "doc", "score")


def _ints(values: np.ndarray, kind: type = np.int32) -> bytes:
    return np.ascontiguousarray(values, kind).tobytes()


def _postings(source: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """One row for each group of documents: its size and the postings (term, place, count) of the terms asked for.

    Places follow the order of the document ids; documents without such terms only count in the totals.
    """
    shared = source.sparkSession.sparkContext.broadcast(vocabulary)
    doc_type = source.schema["doc"].dataType
    schema = T.StructType([T.StructField("docs", T.ArrayType(doc_type))] + [T.StructField(n, T.BinaryType()) for n in ("lengths", "terms", "places", "counts")] + [T.StructField(n, T.LongType()) for n in ("n_docs", "n_words")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names: list[pa.Array] = []
        parts: list[tuple[np.ndarray, ...]] = []
        rows = n_docs = n_words = n_postings = 0

        def group() -> pa.RecordBatch:
            ids = pa.concat_arrays(names)
            lengths, terms, places, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
            place_of = np.empty(len(ids), np.int64)
            order = pc.sort_indices(pa.table({"i": ids}), sort_keys=[("i", "ascending")], null_placement="at_start")
            place_of[order.to_numpy()] = np.arange(len(ids))
            places = place_of[places]
            by_term = np.lexsort((places, terms))
            docs = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids.take(order))
            values = [_ints(lengths[order.to_numpy()], np.int64), _ints(terms[by_term]), _ints(places[by_term]), _ints(counts[by_term])]
            columns = [docs, *[pa.array([v], pa.binary()) for v in values], pa.array([n_docs], pa.int64()), pa.array([n_words], pa.int64())]
            return pa.RecordBatch.from_arrays(columns, names=schema.names)

        for batch in batches:
            for part in slices(batch.column(1)):
                term, doc = words_of(part)
                length = np.bincount(doc, minlength=part.rows)
                n_docs, n_words = n_docs + int((length > 0).sum()), n_words + int(length.sum())
                found = np.searchsorted(known, term)
                found[found == known.size] = 0
                hit = known[found] == term
                pair, count = np.unique(doc[hit] << 32 | found[hit], return_counts=True)
                with_terms, place = np.unique(pair >> 32, return_inverse=True)
                names.append(batch.column(0).slice(part.first, part.rows).take(pa.array(with_terms)))
                parts.append((length[with_terms], pair & 0xFFFFFFFF, place + rows, count))
                rows, n_postings = rows + with_terms.size, n_postings + pair.size
                if rows >= GROUP_DOCS or n_postings >= GROUP_POSTINGS:
                    yield group()
                    names, parts, rows, n_docs, n_words, n_postings = [], [], 0, 0, 0, 0
        if names:
            yield group()

    return source.mapInArrow(run, schema)


def _document_frequencies(postings: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each of the ``size`` terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(np.frombuffer(value.as_buffer(), np.int32), minlength=size)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["term", "n"])

    out = np.zeros(size, np.int64)
    rows = postings.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    for row in rows.toLocalIterator():  # at most one row for each term of the queries
        out[row.term] = row.n
    return out


def _owned(postings: DataFrame, shared, stage: int, n_docs: int, n_words: int, doc_type: T.DataType, last: bool) -> DataFrame:
    """The postings that a stage owns, for each bundle that has their terms: (term, place, part of the score).

    Each group of documents gives each bundle a row, which tells its size; only the last stage needs the ids.
    """
    kinds = [("group", T.LongType()), ("bundle", T.IntegerType()), ("size", T.LongType()), ("docs", T.ArrayType(doc_type)), ("terms", T.BinaryType()), ("places", T.BinaryType()), ("parts", T.BinaryType())]
    schema = T.StructType([T.StructField(n, t) for n, t in kinds])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundles, _, owner = shared.value
        for batch in batches:
            for row in range(batch.num_rows):
                length = np.frombuffer(batch.column(2)[row].as_buffer(), np.int64)
                term, place, count = (np.frombuffer(batch.column(i)[row].as_buffer(), np.int32) for i in (3, 4, 5))
                own = owner[term] == stage
                term, place, count = term[own], place[own], count[own].astype(np.int64)
                m = 100 - 25 + 25 * length[place] * n_docs // max(n_words, 1)
                part = 1_000_000_000 * count // (1000 * count + 12 * m)
                docs = batch.column(1).slice(row, 1)
                docs = docs if last else pa.nulls(1, docs.type)
                for number, bundle in enumerate(bundles):
                    in_bundle = np.isin(term, bundle.term) if len(bundles) > 1 else slice(None)
                    values = [_ints(x[in_bundle]) for x in (term, place, part)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(row, 1), pa.array([number], pa.int32()), pa.array([length.size], pa.int64()), docs, *[pa.array([v], pa.binary()) for v in values]],
                        names=schema.names,
                    )

    return postings.select("group", "docs", "lengths", "terms", "places", "counts").mapInArrow(run, schema)


def _add(bundle: Bundle, weights: np.ndarray, left: pa.Table, right: pa.Table) -> np.ndarray:
    """The bundle's accumulators, queries by documents, with the contributions of a stage's postings added."""
    n_queries = int(bundle.query.max()) + 1
    scores = np.zeros((n_queries, right["size"][0].as_py()), np.int64)
    for row in range(left.num_rows):
        query, place = (np.frombuffer(left[c][row].as_buffer(), np.int32) for c in ("queries", "places"))
        scores[query, place] = np.frombuffer(left["scores"][row].as_buffer(), np.int64)
    term, place, part = (np.frombuffer(right[c][0].as_buffer(), np.int32) for c in ("terms", "places", "parts"))
    distinct, first = np.unique(term, return_index=True)
    last = np.append(first[1:], term.size)
    for i, query, repeats in bundle.matrix(distinct):
        own = slice(first[i], last[i])
        scores[np.ix_(query, place[own])] += (repeats * weights[distinct[i]])[:, None] * part[own].astype(np.int64)
    return scores


def _carry_on(shared, stage: int, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Gives the accumulators that may still belong to the ``k`` best documents after the later stages."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        bundles, weights, owner = shared.value
        bundle = bundles[right["bundle"][0].as_py()]
        scores = _add(bundle, weights, left, right)
        later = owner[bundle.term] > stage
        to_come = np.bincount(bundle.query[later], (bundle.repeats * weights[bundle.term])[later], scores.shape[0]).astype(np.int64) * PART_LIMIT
        keep = scores > 0
        if scores.shape[1] > k:
            keep &= scores + to_come[:, None] >= np.partition(scores, -k, axis=1)[:, -k][:, None]
        query, place = np.nonzero(keep)
        values = [_ints(query), _ints(place), _ints(scores[query, place], np.int64)]
        return pa.table([right["group"], right["bundle"], *[pa.array([v], pa.binary()) for v in values]], names=["group", "bundle", "queries", "places", "scores"])

    return run


def _best(shared, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Gives the ``k`` best documents of one group for each query of a bundle."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        bundles, weights, _ = shared.value
        number = right["bundle"][0].as_py()
        scores = _add(bundles[number], weights, left, right)
        least = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.zeros(scores.shape[0], np.int64)
        query, place = np.nonzero((scores > 0) & (scores >= least[:, None]))
        value = scores[query, place]
        order = np.lexsort((place, -value, query))
        query, place, value = query[order], place[order], value[order]
        best = np.arange(query.size) - np.searchsorted(query, query, side="left") < k
        docs = right["docs"].combine_chunks().flatten().take(pa.array(place[best]))
        return pa.table([pa.array(query[best] + number * BUNDLE, pa.int64()), docs, pa.array(value[best])], names=["query", "doc", "score"])

    return run
