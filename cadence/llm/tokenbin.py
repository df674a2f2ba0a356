"""Token ids on disk, each in the fewest bits that the vocabulary needs.

A dataset is a folder of Parquet files whose rows are blocks. A block holds
whole documents, about ``BLOCK_IDS`` ids, as one packed binary value: id ``i``
begins at bit ``i * bits``, so any range of ids can be unpacked by itself.
Each block names its documents, their lengths and the number of ids before it
in its part. Parts and blocks follow the order of the document ids; Parquet
statistics on ``first_doc`` and ``first_id`` let a reader skip to a place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm.text_encoder import text_encoder

BLOCK_IDS = 1 << 18
#: Ids packed or unpacked at a time; a multiple of 8, so that each step fills whole bytes.
STEP = 1 << 16


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Store each id in ``bits`` bits, highest first, one after the other."""
    if bits in (8, 16, 32):
        return ids.astype(f">u{bits // 8}").tobytes()
    out = []
    for i in range(0, ids.size, STEP):
        raw = ids[i : i + STEP].astype(">u4").view(np.uint8).reshape(-1, 4)
        out.append(np.packbits(np.unpackbits(raw, axis=1)[:, 32 - bits :]).tobytes())
    return b"".join(out)


def unpack(packed: bytes, bits: int, first: int, count: int) -> np.ndarray:
    """Ids [first, first + count) of a packed value, reading only their bytes."""
    if bits in (8, 16, 32):
        return np.frombuffer(packed, f">u{bits // 8}", count, first * bits // 8).astype(np.uint32)
    out = np.empty(count, np.uint32)
    data = np.frombuffer(packed, np.uint8)
    for i in range(0, count, STEP):
        n = min(STEP, count - i)
        begin = (first + i) * bits
        part = np.unpackbits(data[begin // 8 : -(-(begin + n * bits) // 8)])[begin % 8 :][: n * bits].reshape(n, bits)
        wide = np.zeros((n, 32), np.uint8)
        wide[:, 32 - bits :] = part
        out[i : i + n] = np.packbits(wide, axis=1).view(">u4").ravel()
    return out


def write_token_ids(docs: DataFrame, path: str, tokenizer_file: str, vocabulary_size: int, end_id: int = 0, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id`` and write the ids in ascending order of ``doc_id`` (nulls first).

    A null or empty text has the end id only. Repeated ids are kept, ordered by
    a hash of their texts, by which they are also dealt out to tasks.
    """
    bits = max(1, (max(vocabulary_size, end_id + 1) - 1).bit_length())
    source = docs.select(F.col(f"`{doc_id}`").alias("id"), F.xxhash64(F.col(f"`{text}`")).alias("tie"), F.col(f"`{text}`").alias("text"))
    ordered = source.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").select("id", "text")
    kind = ordered.schema["id"].dataType.simpleString()
    fields = [("part", "int"), ("first_id", "long"), ("n_ids", "long"), ("first_doc", kind), ("docs", f"array<{kind}>"), ("lengths", "array<long>"), ("bits", "int"), ("packed", "binary")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        end = np.array([end_id], np.uint32).tobytes()
        part, before = TaskContext.get().partitionId(), 0
        names: list = []
        values: list[bytes] = []

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(values), np.uint32)
            row = [part, before, ids.size, names[0], names, [len(v) // 4 for v in values], bits, pack(ids, bits)]
            kinds = [pa.int32(), pa.int64(), pa.int64(), id_type, pa.list_(id_type), pa.list_(pa.int64()), pa.int32(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names=[n for n, _ in fields])

        for batch in batches:
            id_type = batch.schema.field(0).type
            for i in range(0, batch.num_rows, 256):
                some = batch.slice(i, 256)
                for name, content in zip(some.column(0).to_pylist(), some.column(1).to_pylist(), strict=True):
                    names.append(name)
                    values.append(encoder.encode(content or "").tobytes() + end)
                    if sum(map(len, values[-1:])) >= 4 * BLOCK_IDS or len(values) % 64 == 0 and sum(map(len, values)) >= 4 * BLOCK_IDS:
                        yield block()
                        before += sum(map(len, values)) // 4
                        names, values = [], []
        if values:
            yield block()

    ordered.mapInArrow(run, ", ".join(f"{n} {k}" for n, k in fields)).write.parquet(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every stored document; ``start`` counts the ids of all documents before it."""
    return _read(spark, path, "ids array<long>", lambda ids: ids.tolist(), pa.list_(pa.int64()))


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every stored document, the checksum over its ids as little-endian 32-bit integers."""
    found = _read(spark, path, "sums array<long>", lambda ids: [ids.size, zlib.crc32(ids.astype("<u4").tobytes())], pa.list_(pa.int64()))
    return found.select("doc_id", "start", F.col("sums")[0].alias("n_tokens"), F.col("sums")[1].alias("ids_crc32"))


def _read(spark: SparkSession, path: str, column: str, of, kind: pa.DataType) -> DataFrame:
    blocks = spark.read.parquet(path)
    id_kind = blocks.schema["first_doc"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, before, docs, lengths, bits, packed = (batch.column(i)[row] for i in range(6))
                lengths, start, out, starts = lengths.as_py(), 0, [], []
                data = packed.as_buffer()
                for n in lengths:
                    out.append(of(unpack(data, bits.as_py(), start, n)))
                    starts.append(before.as_py() + start)
                    start += n
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()] * len(out), pa.int32()), docs.values, pa.array(starts, pa.int64()), pa.array(out, kind)],
                    names=["part", "doc_id", "own", column.split(" ")[0]],
                )

    rows = blocks.select("part", "first_id", "docs", "lengths", "bits", "packed").mapInArrow(run, f"part int, doc_id {id_kind}, own long, {column}")
    # One row for each part: the ids of all parts before it.
    sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = sizes.select("part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return rows.join(before, "part").select("doc_id", (F.col("before") + F.col("own")).alias("start"), column.split(" ")[0])
