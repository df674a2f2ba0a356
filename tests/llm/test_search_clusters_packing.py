"""Ranked search, centroid clustering and sequence packing against plain computations, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pytest

from cadence.llm import centroids, lexical_search, packing, queries, text_encoder

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def ranked(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    """(item, rank, doc, score) by scoring every document for every item."""
    counted = [(i, Counter(WORD.findall(lower(t or "")))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(w for _, c in counted for w in c)
    out = set()
    for item, text in items:
        scores = []
        for doc, c in counted:
            m = 100 - 25 + 25 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m)) for w in WORD.findall(lower(text or "")))
            if score > 0:
                scores.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_search_equals_scoring_every_document(spark, monkeypatch):
    r = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "Ünï", "ABC", "abc"]
    text = lambda n: "".join(r.choices(words, [1 / (i + 1) for i in range(len(words))])[0] + r.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    docs = [(i, text(r.randint(1, 60))) for i in range(400)] + [(i, docs_text) for i, docs_text in enumerate(["w1 w2 w3"] * 60, 400)]
    docs += [(500, None), (501, ""), (502, "?!"), (503, text(20_000))]
    r.shuffle(docs)
    items = [(f"q{i}", text(r.randint(1, 12))) for i in range(30)] + [("null", None), ("none", " . "), ("absent", "zzz"), ("all", "w1 w2 w3 w3"), ("alike", "w1 w2 w3 w3")]
    frame = spark.createDataFrame([(t, i, "x") for i, t in docs], "text string, doc_id long, group string").repartition(5)
    asked = spark.createDataFrame(items, "item_id string, text string")
    found = lambda: {tuple(x) for x in lexical_search.rank_documents(frame, asked, k=7).collect()}
    want = ranked(docs, items, 7)
    assert found() == want
    # The same with small groups of documents, several bundles and several passes.
    for name, value in (("GROUP_DOCS", 16), ("BUNDLE", 3), ("PASS_WORDS", 60)):
        monkeypatch.setattr(lexical_search, name, value)
    assert found() == want


def test_search_of_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([("b", "one two"), ("b", "one two"), (None, "one two"), ("a", "one"), ("c", "x y z")], "doc_id string, text string")
    asked = spark.createDataFrame([(1, "two")], "item_id int, text string")
    got = [(r.rank, r.doc_id) for r in lexical_search.rank_documents(docs, asked).orderBy("rank").collect()]
    assert got == [(1, None), (2, "b"), (3, "b")]
    assert lexical_search.rank_documents(docs.limit(0), asked).isEmpty() and lexical_search.rank_documents(docs, asked.limit(0)).isEmpty()


def lloyd(vectors: dict[int, list], k: int, rounds: int) -> tuple[dict[int, tuple[int, int]], list]:
    ints = {i: [math.floor(64 * x) for x in v] for i, v in vectors.items()}
    first = sorted(ints, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]
    middle = [ints[i] for i in first]
    for left in range(rounds, -1, -1):
        own = {i: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(middle)) for i, v in ints.items()}
        if left:
            groups = [[ints[i] for i in ints if own[i][1] == n] for n in range(len(middle))]
            middle = [[sum(column) // len(g) for column in zip(*g, strict=True)] if g else c for g, c in zip(groups, middle, strict=True)]
    return {i: (n, d) for i, (d, n) in own.items()}, middle


@pytest.mark.parametrize("width", [3, 10])
def test_clusters_equal_the_plain_method(spark, monkeypatch, width):
    monkeypatch.setattr(centroids, "ROWS", 16)
    r = random.Random(width)
    vectors = {i: [r.gauss(i % 4, 0.7) for _ in range(10)] for i in range(200)} | {i: [0.0] * 10 for i in range(200, 230)} | {300: [5000.0, *[-1.0] * 9]}
    odd = [(1000, None), (1001, []), (1002, [1.0] * 9), (1003, [float("nan"), *[1.0] * 9]), (1004, [float("-inf"), *[1.0] * 9]), (1005, [None, *[1.0] * 9])]
    frame = spark.createDataFrame([(v, i, "x") for i, v in [*vectors.items(), *odd]], "embedding array<double>, vec_id long, chunk string").repartition(3)
    for k in (6, 500):
        got = centroids.cluster_vectors(frame, dimensions=10, k=k, width=width)
        want, middle = lloyd(vectors, k, 3)
        assert {x.id: (x.cluster, x.distance) for x in got.members.collect()} == want and got.centroids.tolist() == middle
    nothing = centroids.cluster_vectors(frame.where("vec_id >= 1000"), dimensions=10)
    assert nothing.members.isEmpty() and not len(nothing.centroids)


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> int:
    """The number of sequences when documents go one by one, longest first, where the least is left over."""
    gaps: list[int] = []
    used = 0
    for length in sorted((length for length, n in counts.items() for _ in range(n)), reverse=True):
        at = bisect_left(gaps, length)
        gap = gaps.pop(at) if at < len(gaps) else capacity
        used += gap == capacity
        if gap > length:
            insort(gaps, gap - length)
    return used


@pytest.mark.parametrize("capacity, seed", [(1, 0), (2, 1), (10, 2), (64, 3), (64, 4), (1024, 5)])
def test_plans_fill_sequences_without_gaps(capacity, seed):
    r = random.Random(seed)
    counts = {length: r.choice([0, 1, 2, 7, 500]) for length in range(1, capacity + 1)}
    fill: dict[int, list[tuple[int, int]]] = {}
    placed: Counter = Counter()
    for s in packing.plan_sequences(counts, capacity):
        assert s.first == placed[s.length]
        placed[s.length] += s.count
        for i in range(s.count):
            fill.setdefault(s.sequence + i // s.each, []).append((s.offset + i % s.each * s.length, s.length))
    assert placed == Counter({length: n for length, n in counts.items() if n})
    for own in fill.values():
        own.sort()
        ends = [0, *(at + length for at, length in own)]
        assert [at for at, _ in own] == ends[:-1] and ends[-1] <= capacity
        assert sum(3 * length > capacity for _, length in own) <= 2 or capacity < 3
    assert sorted(fill) == list(range(len(fill))) and len(fill) <= 1.002 * best_fit_decreasing(counts, capacity) + 1


@pytest.mark.parametrize("sent", [packing.SENT, 0])
def test_packed_documents_equal_the_library(spark, tmp_path, monkeypatch, sent):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "SENT", sent)
    library = Tokenizer.from_file(queries.tokenizer_file())
    r = random.Random(9)
    texts = [" ".join(r.choices(["alpha", "beta", "Gamma", "é", "12", "\n"], k=r.choice([3, 40, 900, 3000]))) for _ in range(300)]
    texts += [None, "", "", "<|endoftext|> a", "x" * 100_000, *["same text"] * 200]
    frame = spark.createDataFrame([(t, i, 1) for i, t in enumerate(texts)], "text string, doc_id long, length int")
    frame.repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.packed_documents(spark, str(tmp_path)).collect()
    whole = {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    seen: dict[int, int] = {}
    for row in sorted(rows, key=lambda x: (x.doc_id, x.piece)):
        own = whole[row.doc_id][row.start : row.start + row.length]
        assert row.start == seen.get(row.doc_id, 0) and row.ids_crc32 == zlib.crc32(np.array(own, "<u4").tobytes())
        assert row.length == 1024 or row.piece == 0
        seen[row.doc_id] = row.start + row.length
    assert seen == {i: len(ids) for i, ids in whole.items()}
    assert len({x.sequence_id for x in rows}) <= 1.03 * sum(map(len, whole.values())) / 1024 + 1

    pieces = packing.pack_documents(frame, queries.tokenizer_file())
    full = {x.sequence_id: np.frombuffer(x.ids, "<u4") for x in packing.sequences(pieces).collect()}
    assert all(x.size <= 1024 for x in full.values()) and sum(x.size for x in full.values()) == sum(map(len, whole.values()))
    for x in pieces.collect():
        assert full[x.sequence_id][x.offset : x.offset + x.length].tolist() == np.frombuffer(x.ids, "<u4").tolist()
    assert packing.pack_documents(frame.limit(0), queries.tokenizer_file()).isEmpty()


def test_encoder_equals_the_library_on_odd_texts():
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    r = random.Random(3)
    signs = [chr(c) for c in (32, 10, 9, 13, 0x85, 0xA0, 0x1C, 0x2028, 0x3000, 0x301, 0x1F600, 0x4E00, 0xBC, 0x661, 39, 0)] + ["'s", "a", "B", "7", "<|endoftext|>"]
    for text in [" " * 1_000_000 + "a", "z" * 300_000, "", *("".join(r.choices(signs, k=200)) for _ in range(200))]:
        assert text_encoder.text_encoder(file).encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
