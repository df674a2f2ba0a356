"""The artist co-listening graph, worked on through its session incidence.

Two artists are linked with weight w(u, v) = number of sessions in which both
were played. Listing those links would emit every pair of artists of a
session, which explodes for a long session. Both algorithms here instead
iterate over the (session, artist) incidence rows, which grow linearly:

* PageRank: sum over neighbours u of r(u)·w(u,v)/W(u) equals, with
  x(u) = r(u)/W(u), the sum over v's sessions s of (S(s) - x(v)) where
  S(s) is the sum of x over the artists of s, so x(v) is taken off once for
  each of v's sessions at the end; and W(u) is the sum over u's
  sessions of (artists in s - 1).
* Connected components: propagation of the least artist id, alternating
  artist -> session -> artist, with labels replaced by their own labels.

Each iteration is a few aggregates and joins; state is checkpointed to the
shared checkpoint folder every iteration to cut lineage. PageRank joins
the state of the nodes by shuffles, as a broadcast of all nodes in every iteration
would fill the driver's memory. The neighbour count
is the size of the union of a node's sessions: nodes are numbered, and the
numbers of a session's nodes are kept as bitmaps, which merge without listing
pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.identity import with_identity
from cadence.session import ensure_checkpoint_dir


def incidence(fact: DataFrame) -> DataFrame:
    """Distinct (session, node) pairs of the fact rows; sessions are identified by session_id."""
    return (
        fact.where(F.col("artist_id").isNotNull())
        .select(F.col("session_id").alias("s"), F.col("artist_id").alias("v"))
        .distinct()
    )


def _checkpoint(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _shuffled(df: DataFrame) -> DataFrame:
    """``df`` for a join that puts it together in the tasks, not on the driver."""
    return df.hint("shuffle_hash")


def pagerank(
    inc: DataFrame, damping: float = 0.85, tol: float = 1e-9, max_iter: int = 200
) -> DataFrame:
    """(artist_id, rank, degree, rank_pos) for every node of the incidence."""
    inc = _checkpoint(inc)
    linked = inc.where(F.col("s").isNotNull())
    sizes = linked.groupBy("s").agg(F.count(F.lit(1)).alias("_size"))
    weights = linked.join(_shuffled(sizes), "s").groupBy("v").agg(F.sum(F.col("_size") - 1).alias("W"), F.count(F.lit(1)).alias("_in"))
    nodes = inc.select("v").distinct().join(_shuffled(weights), "v", "left").fillna({"W": 0, "_in": 0})
    nodes = _checkpoint(nodes)
    n = nodes.count()
    ranks = _checkpoint(nodes.withColumn("r", F.lit(1.0 / n)))
    dangling = ranks.where(F.col("W") == 0).agg(F.coalesce(F.sum("r"), F.lit(0.0))).first()[0]
    for _ in range(max_iter):
        x = ranks.select("v", F.when(F.col("W") > 0, F.col("r") / F.col("W")).otherwise(F.lit(0.0)).alias("x"))
        per_session = linked.join(_shuffled(x), "v").groupBy("s").agg(F.sum("x").alias("_sx"))
        incoming = linked.join(_shuffled(per_session), "s").groupBy("v").agg(F.sum("_sx").alias("c"))
        own = F.when(F.col("W") > 0, F.col("_in") * F.col("r") / F.col("W"))
        base = (1.0 - damping) / n + damping * dangling / n
        new = ranks.join(_shuffled(incoming), "v", "left").select(
            "v", "W", "_in", F.col("r").alias("_old"), (F.lit(base) + F.lit(damping) * F.coalesce(F.col("c") - own, F.lit(0.0))).alias("r")
        )
        # Each iteration refers to the previous ranks several times, so the
        # plan is cut every iteration to keep it from growing.
        new = _checkpoint(new)
        # One pass gives both the change and the next dangling mass.
        delta, dangling = new.agg(
            F.sum(F.abs(F.col("r") - F.col("_old"))), F.coalesce(F.sum(F.when(F.col("W") == 0, F.col("r"))), F.lit(0.0))
        ).first()
        ranks = new.drop("_old")
        if delta < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {delta} after {max_iter} rounds")
    ranked = ranks.join(_shuffled(neighbour_counts(linked)), "v", "left").select(
        F.col("v").alias("artist_id"),
        F.col("r").alias("rank"),
        F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"),
    )
    return with_rank_position(ranked)


def neighbour_counts(linked: DataFrame) -> DataFrame:
    """(v, degree): how many other nodes share a group ``s`` with each node of (s, v) rows, exactly."""
    numbered = with_identity(linked.select("v").distinct(), "_id", ["v"])
    members = linked.join(_shuffled(numbered), "v").select("s", F.bitmap_bucket_number("_id").alias("_bucket"), F.bitmap_bit_position("_id").alias("_bit"))
    bitmaps = members.groupBy("s", "_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    merged = linked.join(_shuffled(bitmaps), "s").groupBy("v", "_bucket").agg(F.bitmap_or_agg("_bits").alias("_bits"))
    return merged.groupBy("v").agg((F.sum(F.bitmap_count("_bits")) - F.lit(1)).alias("degree"))


def with_rank_position(ranked: DataFrame) -> DataFrame:
    """rank_pos = 1 + number of nodes with a greater rank, from a distributed sort."""
    ordered = with_identity(ranked.withColumn("_neg", -F.col("rank")), "_pos", ["_neg", "artist_id"])
    first = ordered.groupBy("rank").agg(F.min("_pos").alias("_first"))
    return ordered.join(_shuffled(first), "rank").select(
        "artist_id", "rank", "degree", (F.col("_first") + F.lit(1)).cast("int").alias("rank_pos")
    )


def incidence_components(inc: DataFrame) -> DataFrame:
    """(v, component) for every node of (s, v) rows: the least node reachable through shared groups ``s``.

    Each round gives a node the least label of its groups, passes that on to
    the node it was labelled by so far, and then replaces every label by that
    label's own. Chains so shrink by a factor each round. Ends when no label
    changes.
    """
    linked = _checkpoint(inc.where(F.col("s").isNotNull()).select("s", "v"))
    labels = _checkpoint(inc.select("v").distinct().withColumn("label", F.col("v")))
    while True:
        per_group = linked.join(labels, "v").groupBy("s").agg(F.min("label").alias("found"))
        found = linked.join(per_group, "s").groupBy("v").agg(F.min("found").alias("found"))
        nearer = labels.join(found, "v", "left").select("v", "label", F.least("label", F.coalesce("found", "label")).alias("found"))
        passed_on = nearer.where("found < label").groupBy(F.col("label").alias("v")).agg(F.min("found").alias("passed"))
        nearer = nearer.join(passed_on, "v", "left").select("v", F.col("label").alias("_old"), F.least("found", F.coalesce("passed", "found")).alias("label"))
        nearer = _checkpoint(nearer)
        own = nearer.select(F.col("v").alias("label"), F.col("label").alias("_next"))
        new = _checkpoint(nearer.join(own, "label").select("v", "_old", F.col("_next").alias("label")))
        labels = new.drop("_old")
        if new.where(F.col("label") != F.col("_old")).isEmpty():
            return labels.withColumnRenamed("label", "component")


def connected_components(inc: DataFrame) -> DataFrame:
    """(artist_id, component, component_size): component is the least reachable node id."""
    found = incidence_components(inc)
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return found.join(sizes, "component").select(F.col("v").alias("artist_id"), "component", "component_size")
