"""Operators checked against plain-Python brute force on small made-up rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cadence import schemas
from cadence.operators import activity, graph, ranking, sequences, sketches
from cadence.operators.identity import with_identity, with_time_identity


def _sort_key(row):
    return tuple((v is not None, v) for v in row)


def test_identity_is_position_in_order_whatever_the_partitioning(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice([None, 1, 2, 2, 3]), rnd.choice([None, "a", "b", "é", "Z"]), i) for i in range(300)]
    rows += [(2, "b", 1000 + i) for i in range(100)]  # one hot value of the first column
    want = {r: i + 10 for i, r in enumerate(sorted(rows, key=_sort_key))}
    for parts in (1, 3, 11):
        df = spark.createDataFrame(rows, "a int, b string, c int").repartition(parts)
        got = with_identity(df, "id", ["a", "b", "c"], start=10, partitions=5).collect()
        assert {(r.a, r.b, r.c): r.id for r in got} == want


def _events(seed: int, users: int = 6, n: int = 600):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        user = "hot" if rnd.random() < 0.4 else f"u{rnd.randrange(users)}"
        rows.append((user, rnd.randrange(0, 40_000_000)))
    rows += [("hot", 5_000_000)] * 3  # equal timestamps never split a session
    return rows


def test_gap_sessions_match_a_sequential_scan(spark):
    rows = _events(1)
    df = spark.createDataFrame(rows, "u string, ts long")
    got = sequences.gap_sessions(df, ["u"], "ts", gap=1_800_000, chunk_ms=700_000).collect()
    want = {}
    for user in {u for u, _ in rows}:
        times = sorted(t for u, t in rows if u == user)
        n, prev = 0, None
        for t in times:
            if prev is None or t - prev >= 1_800_000:
                n += 1
            want.setdefault((user, t), n)
            prev = t
    assert {(r.u, r.ts): r.session_no for r in got} == want


def test_running_sum_and_previous_row_across_chunks(spark):
    rows = [(u, t, i % 5) for i, (u, t) in enumerate(_events(2)) if (u, t) != ("hot", 5_000_000)]
    df = spark.createDataFrame(rows, "u string, ts long, x int").withColumn("c", F.floor(F.col("ts") / 900_000))
    summed = sequences.running_sum(df, ["u"], ["ts", "x"], "x", "c", "cum")
    prev = sequences.previous_row(df, ["u"], ["ts", "x"], ["ts"], "c", "p")
    got_sum = {(r.u, r.ts, r.x): r.cum for r in summed.collect()}
    got_prev = {(r.u, r.ts, r.x): (r.p.ts if r.p else None) for r in prev.collect()}
    for user in {u for u, _, _ in rows}:
        mine = sorted((t, x) for u, t, x in rows if u == user)
        total, last = 0, None
        for t, x in mine:
            total += x
            assert got_sum[(user, t, x)] == total
            assert got_prev[(user, t, x)] == last
            last = t


def test_competition_rank_keeps_ties(spark):
    scores = [("a", 5), ("b", 9), ("c", 9), ("d", 1), ("e", 5), ("f", 7)]
    df = spark.createDataFrame(scores, "k string, s int")
    got = {r.k: r.rank for r in ranking.competition_rank(df, "s", k=3).collect()}
    assert got == {"b": 1, "c": 1, "f": 3}


def _log(spark, rows):
    return spark.createDataFrame(
        rows, "userId string, page string, song string, artist string, ts long, length double, level string, sessionId long"
    )


def test_sketches_stay_within_their_error_bounds(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(20_000):
        song = "hit" if i % 10 == 0 else f"s{rnd.randrange(3000)}"
        rows.append((str(rnd.randrange(800)), "NextSong", song, None if i % 97 == 0 else "x",
                     1_541_000_000_000 + rnd.randrange(3) * 86_400_000, float(rnd.randrange(100, 500)),
                     rnd.choice(["free", "paid"]), rnd.randrange(50)))
    log = _log(spark, rows)
    approx = {(r.day, r.song, r.artist): r.approx_listeners for r in sketches.approx_distinct_listeners_daily(log).collect()}
    exact = log.groupBy(F.to_date(F.timestamp_millis("ts")).alias("day"), "song", "artist").agg(
        F.count_distinct("userId").alias("n")
    )
    for r in exact.collect():
        est = approx[(r.day, r.song, r.artist)]
        if r.n <= 10:
            assert est == r.n
        assert abs(est - r.n) <= 0.15 * r.n
    heavy = {(r.song, r.artist): r.est_plays for r in sketches.approx_top_songs(log).collect()}
    counts = {}
    for row in rows:
        counts[(row[2], row[3])] = counts.get((row[2], row[3]), 0) + 1
    n = len(rows)
    for key, c in counts.items():
        if c >= 0.002 * n:
            assert key in heavy and abs(heavy[key] - c) <= 0.0005 * n
        if c < 0.0005 * n:
            assert key not in heavy
    q = sketches.approx_song_length_quantiles(log).collect()
    for r in q:
        values = sorted(row[5] for row in rows if row[6] == r.level)
        for p, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            lo, hi = values.index(v), len(values) - values[::-1].index(v)
            assert lo - 0.01 * len(values) <= p * len(values) <= hi + 0.01 * len(values)


def test_stratified_sample_is_reproducible(spark):
    rows = [(str(i % 50), "NextSong", "s", "a", i, 1.0, "free" if i % 3 else "paid", 1) for i in range(30_000)]
    log = _log(spark, rows)
    a = sorted(tuple(r) for r in sketches.stratified_sample_by_level(log, seed=9).collect())
    b = sorted(tuple(r) for r in sketches.stratified_sample_by_level(log.repartition(7, "ts"), seed=9).collect())
    assert a == b
    for level, f in (("free", 0.01), ("paid", 0.10)):
        n = sum(1 for r in rows if r[6] == level)
        kept = sum(1 for r in a if r[1] == level)
        assert abs(kept - n * f) <= 4 * (n * f * (1 - f)) ** 0.5


def test_neighbour_counts_are_exact_beyond_a_thousand(spark):
    rows = [("big", f"n{i}") for i in range(1500)] + [("other", f"n{i}") for i in range(1490, 1600)] + [("alone", "x")]
    got = {r.v: r.degree for r in graph.neighbour_counts(spark.createDataFrame(rows, "s string, v string")).collect()}
    assert (got["n0"], got["n1495"], got["n1550"], got["x"]) == (1499, 1599, 109, 0)


def _brute_pagerank(pairs_by_session, nodes, d=0.85, iters=300):
    w = {}
    for members in pairs_by_session.values():
        members = sorted(members)
        for i, u in enumerate(members):
            for v in members[i + 1:]:
                w[(u, v)] = w.get((u, v), 0) + 1
                w[(v, u)] = w.get((v, u), 0) + 1
    total = {u: 0 for u in nodes}
    nbrs = {u: set() for u in nodes}
    for (u, v), c in w.items():
        total[u] += c
        nbrs[u].add(v)
    n = len(nodes)
    r = {u: 1 / n for u in nodes}
    for _ in range(iters):
        dangling = sum(r[u] for u in nodes if total[u] == 0)
        r = {v: (1 - d) / n + d * (sum(r[u] * w[(u, v)] / total[u] for u in nbrs[v]) + dangling / n) for v in nodes}
    return r, {u: len(nbrs[u]) for u in nodes}


def test_pagerank_and_components_match_pairwise_graph(spark):
    rnd = random.Random(11)
    rows = [(rnd.randrange(25), f"A{rnd.randrange(15):02d}") for _ in range(150)]
    rows += [(None, "A99"), (100, "A98")]  # a node without a session, a node alone in its session
    fact = spark.createDataFrame(rows, "session_id int, artist_id string")
    inc = graph.incidence(fact)
    got = {r.artist_id: r for r in graph.pagerank(inc, tol=1e-9, max_iter=150).collect()}
    sessions = {}
    for s, a in rows:
        if s is not None:
            sessions.setdefault(s, set()).add(a)
    nodes = sorted({a for _, a in rows})
    want, degree = _brute_pagerank(sessions, nodes)
    assert set(got) == set(nodes)
    for a in nodes:
        assert abs(got[a].rank - want[a]) < 1e-6
        assert got[a].degree == degree[a]
        assert got[a].rank_pos == 1 + sum(1 for b in nodes if want[b] > want[a] + 1e-12)
    comps = {r.artist_id: (r.component, r.component_size) for r in graph.connected_components(inc).collect()}
    parent = {a: a for a in nodes}

    def find(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for members in sessions.values():
        members = sorted(members)
        for b in members[1:]:
            ra, rb = find(members[0]), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for a in nodes:
        groups.setdefault(find(a), []).append(a)
    for members in groups.values():
        for a in members:
            assert comps[a] == (min(members), len(members))


def test_time_identity_numbers_distinct_rows_in_order_and_places_them_once(spark):
    rows = [(t, b, c) for t in ("2018-11-01 00:00:00", "2018-11-01 23:59:59", "2018-11-03 05:00:00", None) for b in (None, 2, 1) for c in ("é", "z", None)]
    df = spark.createDataFrame(rows * 2, "t string, b int, c string").select(F.col("t").cast("timestamp_ntz").alias("t"), "b", "c")
    numbered = with_time_identity(df, "id", ["t", "b", "c"], start=10, partitions=5)
    got = {(str(r.t) if r.t else None, r.b, r.c): r.id for r in numbered.collect()}
    order = sorted(rows, key=lambda r: [(v is not None, v.encode() if isinstance(v, str) else v or 0) for v in r])
    assert numbered.count() == len(rows) and got == {r: 10 + i for i, r in enumerate(order)}


def test_narrow_records_tell_records_apart_by_all_columns(spark):
    rows = [(1, "x", None), (1, None, "x"), (1, "x", "x"), (1, "x", None), (2, None, None)]
    narrow = activity.narrow_records(spark.createDataFrame(rows, "k int, a string, b string"), "k")
    assert sorted(r.k for r in narrow.collect()) == [1, 1, 1, 2]
    plan = narrow._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [k#" in plan and ", a#" not in plan.split("Aggregate [")[1].split("]")[0]


def test_ranks_are_put_together_without_broadcasts(spark):
    inc = spark.createDataFrame([(i // 3, f"A{i % 7}") for i in range(60)], "s int, v string")
    plan = graph.neighbour_counts(inc)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("shuffle_hash") == 2


def test_session_percentiles_move_no_songs(spark):
    log = spark.range(3).select(*[F.col("id").cast("string").cast(f.dataType).alias(f.name) for f in schemas.LANDED_LOG.fields])
    plan = activity.session_length_percentiles(log)._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert grouped and not [line for line in grouped if "artist#" in line]
