"""Benchmark decontamination with a positional inverted index.

The training corpus is indexed by document: for each document, the postings
(term, position) of every term that occurs in the benchmark, sorted by term.
The index is stored on shared storage and read twice: to count how common the
terms are, and to search.

A phrase of the benchmark is searched from its rarest term: each posting of
that term gives a place where the phrase would begin, and the lists of the
other terms, shifted by their offsets in the phrase, are intersected from rare
to common until no place is left or all terms agree. A proximity search also
begins at the rarest term and widens a stretch of words until it holds all
others. No posting crosses the network, because all postings of a document lie
together.

The benchmark itself is a query set. Its terms are sent to the tasks in blocks
of at most ``BLOCK_WORDS`` words; a larger benchmark takes more passes over
the stored index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.textbuf import ByteHash, Slice, runs, slices
from cadence.session import ensure_checkpoint_dir

#: Words of benchmark text sent to the tasks at a time: about 60 MB of windows.
BLOCK_WORDS = 1_000_000
#: Candidate places held at a time.
PLACES = 1 << 20

_BYTES = np.arange(256)
TERM = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)


def terms(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """(hash, document) of each word: runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""
    low = LOWER[part.data]
    start, end, doc = runs(TERM[low], part.offsets)
    return ByteHash(low).spans(start, end), doc


def _per_row(counts: np.ndarray) -> np.ndarray:
    out = np.zeros(counts.size + 1, np.int64)
    np.cumsum(counts, out=out[1:])
    return out


def _binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value for each stretch of an int32 array."""
    values = np.ascontiguousarray(values, np.int32)
    return pa.Array.from_buffers(pa.binary(), offsets.size - 1, [None, pa.py_buffer((offsets * 4).astype(np.int32)), pa.py_buffer(values)])


def build_index(docs: DataFrame, doc_id: str, text: str, vocabulary: np.ndarray) -> DataFrame:
    """(id, n_words, terms, positions) of every row: the postings of the terms in ``vocabulary`` (sorted hashes)."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    source = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for part in slices(batch.column(1)):
                term, doc = terms(part)
                n_words = np.bincount(doc, minlength=part.rows)
                position = np.arange(doc.size) - _per_row(n_words)[doc]
                found = np.searchsorted(known, term)
                found[found == known.size] = 0
                hit = known[found] == term if known.size else np.zeros(term.size, bool)
                found, doc, position = found[hit], doc[hit], position[hit]
                order = np.lexsort((position, found, doc))
                offsets = _per_row(np.bincount(doc, minlength=part.rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, part.rows), pa.array(n_words.astype(np.int64)), _binary(found[order], offsets), _binary(position[order], offsets)],
                    names=["id", "n_words", "terms", "positions"],
                )

    return source.mapInArrow(run, f"id {kind}, n_words long, terms binary, positions binary")


def term_counts(index: DataFrame, size: int) -> np.ndarray:
    """How often the corpus has each of the ``size`` indexed terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(np.frombuffer(value.as_buffer(), np.int32), minlength=size)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["term", "n"])

    rows = index.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    out = np.zeros(size, np.int64)
    for r in rows.toLocalIterator():  # at most one row for each benchmark term
        out[r.term] = r.n
    return out


def _starts(order: np.ndarray, begin: np.ndarray, terms: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(posting, entry) for each entry whose rarest term a posting holds, about PLACES at a time.

    ``order`` lists the entries by their rarest term, and ``begin`` says where each term's entries begin.
    """
    n = begin[terms + 1] - begin[terms]
    used = np.flatnonzero(n)
    n = n[used]
    ends = np.cumsum(n)
    first = 0
    while first < n.size:
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + PLACES, side="right")))
        own = n[first:last]
        row = np.repeat(used[first:last], own)
        nth = np.arange(row.size) - np.repeat(np.cumsum(own) - own, own)
        yield row, order[begin[terms[row]] + nth]
        first = last


class Phrases:
    """Benchmark phrases of at most ``width`` terms, ready to be searched from their rarest term."""

    def __init__(self, items: list[np.ndarray], width: int, counts: np.ndarray) -> None:
        rows = []
        for item, ids in enumerate(items):
            size = min(width, ids.size)
            for at in range(ids.size - size + 1 if size else 0):
                own = np.full(width, -1, np.int64)
                own[:size] = ids[at : at + size]
                rows.append(np.concatenate([[item, size], own]))
        table = np.array(rows, np.int64).reshape(-1, width + 2)
        self.item, self.size, self.ids = table[:, 0], table[:, 1], table[:, 2:]
        common = np.where(self.ids >= 0, counts[self.ids], np.iinfo(np.int64).max)
        self.offset = np.argsort(common, axis=1, kind="stable")  # offsets from the rarest term to the commonest
        rarest = self.ids[np.arange(self.ids.shape[0]), self.offset[:, 0]] if rows else np.zeros(0, np.int64)
        self.order = np.argsort(rarest, kind="stable")
        self.begin = np.searchsorted(rarest[self.order], np.arange(counts.size + 1))

    def search(self, terms: np.ndarray, place: np.ndarray, base: np.ndarray, total: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(phrase, place) of each occurrence; ``base`` is the place of each document's first word."""
        at = np.full(total, -1, np.int64)
        at[place] = terms
        owner = np.searchsorted(base, np.arange(total), side="right") - 1
        for row, phrase in _starts(self.order, self.begin, terms):
            start = place[row] - self.offset[phrase, 0]
            end = start + self.size[phrase] - 1
            ok = (start >= 0) & (end < total)
            ok[ok] = owner[start[ok]] == owner[end[ok]]
            phrase, start = phrase[ok], start[ok]
            for rank in range(1, self.ids.shape[1]):
                shift = self.offset[phrase, rank]
                want = self.ids[phrase, shift]
                ok = (want < 0) | (at[np.minimum(start + shift, total - 1)] == want)
                phrase, start = phrase[ok], start[ok]
                if not phrase.size:
                    break
            yield phrase, start


class TermSets:
    """The distinct terms of benchmark items, ready to be searched within ``span`` words from their rarest term.

    Items with more than ``span`` distinct terms can't occur in such a stretch and are left out.
    """

    def __init__(self, items: list[np.ndarray], span: int, counts: np.ndarray) -> None:
        sets = [np.unique(x) for x in items]
        self.span = span
        self.item = np.array([i for i, x in enumerate(sets) if 0 < x.size <= span], np.int64)
        ranked = [sets[i][np.argsort(counts[sets[i]], kind="stable")] for i in self.item]
        self.size = np.array([x.size for x in ranked], np.int64)
        self.first = _per_row(self.size)[:-1]
        self.ids = np.concatenate([np.zeros(0, np.int64), *ranked]).astype(np.int64)
        rarest = self.ids[self.first]
        self.order = np.argsort(rarest, kind="stable")
        self.begin = np.searchsorted(rarest[self.order], np.arange(counts.size + 1))

    def search(self, terms: np.ndarray, place: np.ndarray, base: np.ndarray, total: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(set, place) of postings of the rarest term that lie in a stretch with all other terms of the set.

        The stretch ends at the posting at first. A term missing from it moves
        the end to the term's next posting, as no earlier end can do, until
        nothing is missing or the stretch has left the posting behind.
        """
        postings = np.sort(terms * total + place)
        bounds = np.append(base, total)
        for row, found in _starts(self.order, self.begin, terms):
            start = place[row]
            doc = np.searchsorted(base, start, side="right") - 1
            limit = np.minimum(start + self.span, bounds[doc + 1])
            state = np.stack([found, start, bounds[doc], limit, start])  # the last row is the end of the stretch
            while state.shape[1]:
                before = state[4].copy()
                for rank in range(1, int(self.size[state[0]].max())):
                    left = np.flatnonzero(self.size[state[0]] > rank)
                    if not left.size:
                        break
                    own, _, low, limit, end = state[:, left]
                    term = self.ids[self.first[own] + rank] * total
                    nth = np.searchsorted(postings, term + np.maximum(end - self.span + 1, low))
                    following = np.where(nth < postings.size, postings[np.minimum(nth, postings.size - 1)] - term, total)
                    state[4, left] = np.maximum(end, following)
                    ok = np.ones(state.shape[1], bool)
                    ok[left] = state[4, left] < limit
                    state, before = state[:, ok], before[ok]
                done = state[4] == before
                yield state[0, done], state[1, done]
                state = state[:, ~done]


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[tuple[list[str], list[np.ndarray]]]:
    """Item ids and term hashes, in blocks of about BLOCK_WORDS words."""
    ids: list[str] = []
    found: list[np.ndarray] = []
    size = 0
    rows = benchmark.select(F.col(f"`{item_id}`").cast("string").alias("i"), F.col(f"`{text}`").alias("t"))
    for row in rows.toLocalIterator():
        part = next(slices(pa.array([row.t], pa.string())))
        found.append(terms(part)[0])
        ids.append("" if row.i is None else row.i)
        size += found[-1].size
        if size >= BLOCK_WORDS:
            yield ids, found
            ids, found, size = [], [], 0
    yield ids, found


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
    item_text: str = "text", width: int = 13, span: int | None = None,
) -> DataFrame:
    """Per row of ``docs``: id, n_words, hits (array of [first word, end) runs), items, near_items.

    ``items``: ids of benchmark items of which ``width`` consecutive words (all
    words of a shorter item) occur in the document as a phrase; ``hits`` covers
    each word in such an occurrence. ``near_items``: items whose distinct words
    all occur within ``span`` consecutive words, in any order (left empty
    without ``span``). Null texts have no words; items without words match
    nothing; repeated rows are reported each.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    vocabulary = np.zeros(0, np.uint64)
    for _, items in _blocks(benchmark, item_id, item_text):
        vocabulary = np.unique(np.concatenate([vocabulary, *items]))
    # The stored row numbers tell repeated rows apart when the results of several blocks are merged.
    index = build_index(docs, doc_id, text, vocabulary).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    counts = term_counts(index, vocabulary.size)
    found, blocks = None, 0
    for ids, items in _blocks(benchmark, item_id, item_text):
        more = _search(index, ids, [np.searchsorted(vocabulary, x) for x in items], width, span, counts)
        found, blocks = more if found is None else found.unionByName(more), blocks + 1
    return (_merged(found) if blocks > 1 else found).drop("row")


def _merged(found: DataFrame) -> DataFrame:
    """The results of several blocks of the benchmark, as one row per document.

    Items of different blocks may share words of a document, so their runs are
    united: each word is covered once, as if all items had been in one block.
    """
    arrays = [F.flatten(F.collect_list(c)).alias(c) for c in ("hits", "items", "near_items")]
    rows = found.groupBy("row", "id", "n_words").agg(*arrays)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("hits")
            hits = pa.array([_united(x.values) for x in batch.column(at)], pa.list_(pa.list_(pa.int64())))
            yield batch.set_column(at, "hits", hits)

    return rows.withColumns({c: F.array_distinct(c) for c in ("items", "near_items")}).mapInArrow(run, rows.schema)


def _united(hits: pa.ListArray) -> list[list[int]]:
    """Runs [first, end) in order, with those that overlap or touch made one."""
    pairs = hits.flatten().to_numpy().reshape(-1, 2)
    if not pairs.size:
        return []
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
    reach = np.maximum.accumulate(pairs[:, 1])
    first = np.flatnonzero(np.r_[True, pairs[1:, 0] > reach[:-1]])
    return np.stack([pairs[first, 0], reach[np.r_[first[1:] - 1, reach.size - 1]]], 1).tolist()


def _search(index: DataFrame, ids: list[str], items: list[np.ndarray], width: int, span: int | None, counts: np.ndarray) -> DataFrame:
    near = TermSets(items, span, counts) if span else None
    shared = index.sparkSession.sparkContext.broadcast((ids, Phrases(items, width, counts), near))
    kind = index.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, phrases, near = shared.value
        for batch in batches:
            words = batch.column(1).to_numpy()
            first = 0
            while first < len(words):
                last = max(first + 1, first + int(np.searchsorted(np.cumsum(words[first:]), 400_000, side="right")))
                yield _search_rows(batch.slice(first, last - first), names, phrases, near)
                first = last

    schema = f"id {kind}, n_words long, row long, hits array<array<long>>, items array<string>, near_items array<string>"
    return index.select("id", "n_words", "row", "terms", "positions").mapInArrow(run, schema)


def _search_rows(batch: pa.RecordBatch, names: list[str], phrases: Phrases, near: TermSets | None) -> pa.RecordBatch:
    rows = batch.num_rows
    base = _per_row(batch.column(1).to_numpy())
    lists = [[np.frombuffer(v.as_buffer(), np.int32) for v in batch.column(c)] for c in (3, 4)]
    doc = np.repeat(np.arange(rows), [x.size for x in lists[0]])
    total = int(base[-1])
    cover = np.zeros(total + 1, np.int64)
    phrase_pairs, near_pairs = ([np.zeros((0, 2), np.int64)] for _ in range(2))
    if total:
        term = np.concatenate(lists[0]).astype(np.int64)
        place = base[doc] + np.concatenate(lists[1])
        for phrase, start in phrases.search(term, place, base[:-1], total):
            np.add.at(cover, start, 1)
            np.subtract.at(cover, start + phrases.size[phrase], 1)
            phrase_pairs.append(_pairs(base, start, phrases.item[phrase]))
        for found, start in near.search(term, place, base[:-1], total) if near else ():
            near_pairs.append(_pairs(base, start, near.item[found]))
    start, end, owner = runs(np.cumsum(cover[:-1]) > 0, base)
    hits: list[list] = [[] for _ in range(rows)]
    for s, e, d in zip(start.tolist(), end.tolist(), owner.tolist(), strict=True):
        hits[d].append([s - int(base[d]), e - int(base[d])])
    found_items = []
    for pairs in (phrase_pairs, near_pairs):
        items: list[list] = [[] for _ in range(rows)]
        for d, i in np.unique(np.concatenate(pairs), axis=0).tolist():
            items[d].append(names[i])
        found_items.append(pa.array([list(dict.fromkeys(x)) for x in items], pa.list_(pa.string())))  # several items may have one id
    return pa.RecordBatch.from_arrays(
        [batch.column(0), batch.column(1), batch.column(2), pa.array(hits, pa.list_(pa.list_(pa.int64()))), *found_items],
        names=["id", "n_words", "row", "hits", "items", "near_items"],
    )


def _pairs(base: np.ndarray, place: np.ndarray, item: np.ndarray) -> np.ndarray:
    """The distinct (document, item) pairs of matches at ``place``."""
    return np.unique(np.stack([np.searchsorted(base, place, side="right") - 1, item], 1), axis=0)
