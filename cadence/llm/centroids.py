"""Centroid clustering (Lloyd's method) with the dimensions dealt out over shards.

Vectors are kept as column blocks: a block holds ``width`` columns of some
thousand vectors, and all blocks of the same columns are a shard. In a round,
each block gives the exact squared distances of its columns to the matching
slice of every centroid. The blocks of the same vectors are added up, which
gives their whole distances and so their nearest centroids. These go back to
the blocks, and each shard works out its own slice of the new centroids.

Everything is counted in integers, so results depend neither on how the
vectors are spread over tasks nor on the order of additions. Only centroids
pass through Spark's driver: ``k`` rows of as many numbers as a vector has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.session import ensure_checkpoint_dir

#: Vectors in a column block.
ROWS = 4096
#: Columns in a column block.
WIDTH = 32
#: Components beyond this, after scaling, count as this: distances then fit 64 bits.
LARGEST = 1 << 27


@dataclass
class Clusters:
    """``members``: (id, cluster, distance) of every vector; ``centroids``: one row of integers for each cluster."""

    members: DataFrame
    centroids: np.ndarray


def cluster_vectors(
    vectors: DataFrame, dimensions: int, k: int = 16, rounds: int = 3, scale: int = 64,
    seed: str = "1", vec_id: str = "vec_id", vector: str = "embedding", width: int = WIDTH,
) -> Clusters:
    """Group the vectors around ``k`` centroids, after ``rounds`` rounds of improving them.

    Components count as ``floor(scale * x)``. Vectors that are null, of another
    length or with a null or non-finite component are left out. The first
    centroids are the vectors whose ids have the smallest sha256 of
    ``seed:id``; if there are fewer than ``k`` vectors, each is a centroid.
    Equal distances go to the smaller cluster number. A centroid becomes the
    componentwise floor of its vectors' mean; one without vectors stays.
    Repeated rows count each. An empty table has no members and no centroids.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    source = vectors.select(F.col(f"`{vec_id}`").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("x"))
    whole = (F.size("x") == dimensions) & F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    source = source.where(F.col("x").isNotNull() & whole)
    first = source.withColumn("hash", F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)).orderBy("hash", "x").limit(k)
    centroids = _integers(np.array([r.x for r in first.collect()], np.float64).reshape(-1, dimensions), scale)

    blocks = _column_blocks(source, dimensions, scale, width).checkpoint()
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(blocks, _nearest(blocks, centroids, width), centroids, width)
    if not len(centroids):
        return Clusters(source.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0), centroids)
    return Clusters(_members(blocks, _nearest(blocks, centroids, width)).checkpoint(), centroids)


def _integers(values: np.ndarray, scale: int) -> np.ndarray:
    return np.clip(np.floor(values * scale), -LARGEST, LARGEST).astype(np.int64)


def _smallest(values: np.ndarray) -> tuple[int, bytes]:
    """The values in the fewest bytes each that hold them all, and that number of bytes."""
    low, high = (int(values.min()), int(values.max())) if values.size else (0, 0)
    size = next(s for s in (1, 2, 4, 8) if -(1 << (8 * s - 1)) <= low and high < 1 << (8 * s - 1))
    return size, np.ascontiguousarray(values, f"<i{size}").tobytes()


def _array(value: pa.Scalar, size: int) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), f"<i{size}").astype(np.int64)


def _column_blocks(source: DataFrame, dimensions: int, scale: int, width: int) -> DataFrame:
    """(chunk, shard, ids, size, packed): the ids stand in the first shard's blocks only."""
    id_type = source.schema["id"].dataType
    schema = T.StructType([
        T.StructField("chunk", T.LongType()), T.StructField("shard", T.IntegerType()), T.StructField("ids", T.ArrayType(id_type)),
        T.StructField("size", T.IntegerType()), T.StructField("packed", T.BinaryType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                ids = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column(0))
                table = _integers(pc.list_flatten(part.column(1)).to_numpy(zero_copy_only=False).reshape(-1, dimensions), scale)
                for shard, first in enumerate(range(0, dimensions, width)):
                    size, packed = _smallest(table[:, first : first + width])
                    own = ids if shard == 0 else pa.nulls(1, ids.type)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([chunk], pa.int64()), pa.array([shard], pa.int32()), own, pa.array([size], pa.int32()), pa.array([packed], pa.binary())], names=schema.names
                    )
                chunk += 1

    return source.mapInArrow(run, schema)


def _nearest(blocks: DataFrame, centroids: np.ndarray, width: int) -> DataFrame:
    """(chunk, clusters, distances) of every chunk of vectors: the partial distances of all its shards, added up."""
    k = len(centroids)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                own = centroids[:, batch.column(1)[row].as_py() * width :][:, :width]
                x = _array(batch.column(3)[row], batch.column(2)[row].as_py()).reshape(-1, own.shape[1])
                distance = (x * x).sum(1)[:, None] - 2 * (x @ own.T) + (own * own).sum(1)
                size, packed = _smallest(distance)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, 1), pa.array([size], pa.int32()), pa.array([packed], pa.binary())], names=["chunk", "size", "packed"])

    def add_up(key: tuple, parts: pa.Table) -> pa.Table:
        total = sum(_array(p, s.as_py()) for p, s in zip(parts["packed"], parts["size"], strict=True)).reshape(-1, k)
        cluster = total.argmin(1)
        values = [cluster.astype("<i4").tobytes(), total[np.arange(len(total)), cluster].astype("<i8").tobytes()]
        return pa.table([pa.array([key[0].as_py()], pa.int64()), *[pa.array([v], pa.binary()) for v in values]], names=["chunk", "clusters", "distances"])

    parts = blocks.select("chunk", "shard", "size", "packed").mapInArrow(partial, "chunk long, size int, packed binary")
    return parts.groupBy("chunk").applyInArrow(add_up, "chunk long, clusters binary, distances binary")


def _moved(blocks: DataFrame, nearest: DataFrame, centroids: np.ndarray, width: int) -> np.ndarray:
    """The centroids after each has moved to the middle of its vectors."""
    k = len(centroids)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sizes and sums of this task's vectors, for each cluster and column."""
        total = np.zeros((2, *centroids.shape), np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                columns = slice(first := batch.column(0)[row].as_py() * width, first + width)
                cluster = np.frombuffer(batch.column(3)[row].as_buffer(), "<i4")
                x = _array(batch.column(2)[row], batch.column(1)[row].as_py()).reshape(cluster.size, -1)
                total[0, :, columns] += np.bincount(cluster, minlength=k)[:, None]
                np.add.at(total[1, :, columns], cluster, x)
        cluster, column = np.nonzero(total[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(v, pa.int64()) for v in (cluster, column, total[0, cluster, column], total[1, cluster, column])], names=["cluster", "column", "n", "total"]
        )

    told = blocks.join(nearest.select("chunk", "clusters"), "chunk").select("shard", "size", "packed", "clusters")
    parts = told.mapInArrow(sums, "cluster long, column long, n long, total long")
    moved = centroids.copy()
    for row in parts.groupBy("cluster", "column").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():  # at most one row for each number of a centroid
        moved[row.cluster, row["column"]] = row.total // row.n
    return moved


def _members(blocks: DataFrame, nearest: DataFrame) -> DataFrame:
    id_type = blocks.schema["ids"].dataType.elementType
    schema = T.StructType([T.StructField("id", id_type), T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                values = [np.frombuffer(batch.column(i)[row].as_buffer(), kind) for i, kind in ((1, "<i4"), (2, "<i8"))]
                yield pa.RecordBatch.from_arrays([batch.column(0)[row].values, *map(pa.array, values)], names=schema.names)

    return blocks.where("shard = 0").join(nearest, "chunk").select("ids", "clusters", "distances").mapInArrow(run, schema)
