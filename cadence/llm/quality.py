"""Quality rules with thresholds learned from the corpus itself.

Every document is measured once (word, symbol, line and repetition counts).
Mergeable quantile sketches of those measures are kept per language and
source, and merged upwards per language and over the whole corpus. A document
is compared with fences derived from its own group's quantiles, so a source
of short product texts and a source of long articles are each judged by what
is usual there. Groups too small to be judged use the next wider group.

The measures travel through the shuffles, never the texts. Sketches combine
before each shuffle, so a source that holds a third of all rows costs no more
than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.llm.textbuf import ByteHash, Slice, mix, runs, shingles, slices, words
from cadence.session import ensure_checkpoint_dir

#: Words in the windows that count as repeated text.
WINDOW = 8
#: Fixed floor under the adaptive rules.
MIN_WORDS, MAX_REPEAT_PCT = 20, 30
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _per_document(flags: np.ndarray, part: Slice) -> np.ndarray:
    total = np.zeros(flags.size + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[part.offsets[1:]] - total[part.offsets[:-1]]


def _same(key: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the keys within their documents, and where a new (document, key) begins."""
    own = key ^ mix(doc.astype(np.uint64) + np.uint64(1))
    order = np.argsort(own)
    own = own[order]
    new = np.ones(own.size, bool)
    new[1:] = own[1:] != own[:-1]
    return order, new


def measure(part: Slice) -> np.ndarray:
    """One row of MEASURES for each document of the slice."""
    out = np.zeros((part.rows, len(MEASURES)), np.int64)
    start, end, doc = words(part)
    if not start.size:
        return out
    hashes = ByteHash(part.data)
    inside = np.zeros(part.data.size + 1, np.int8)
    inside[start] += 1
    np.subtract.at(inside, end, 1)
    in_word = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    out[:, 0] = np.bincount(doc, minlength=part.rows)
    out[:, 1] = _per_document(in_word & ((part.data & 0xC0) != 0x80), part)
    out[:, 2] = _per_document(SYMBOLS[part.data], part)

    line_start, line_end, line_doc = runs(part.data != 10, part.offsets)
    filled = np.zeros(part.data.size + 1, np.int64)
    np.cumsum(in_word, out=filled[1:])
    has_word = filled[line_end] > filled[line_start]
    line_start, line_end, line_doc = line_start[has_word], line_end[has_word], line_doc[has_word]
    order, new = _same(hashes.spans(line_start, line_end), line_doc)
    out[:, 3] = np.bincount(line_doc[order[~new]], minlength=part.rows)

    window, _ = shingles(hashes.spans(start, end), doc, WINDOW)
    if window.size:
        first = np.flatnonzero(doc[: start.size - WINDOW + 1] == doc[WINDOW - 1 :])
        order, new = _same(window, doc[first])
        twice = ~new
        twice[:-1] |= ~new[1:]
        cover = np.zeros(start.size + 1, np.int64)
        at = first[order[twice]]
        np.add.at(cover, at, 1)
        np.subtract.at(cover, at + WINDOW, 1)
        out[:, 4] = np.bincount(doc[np.cumsum(cover[:-1]) > 0], minlength=part.rows)
    return out


def measures(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every document with its measures; a null text has none of anything."""
    kept = [F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(keep)]
    source = docs.select(*kept, F.col(f"`{text}`").alias("text"))
    schema = T.StructType(source.schema.fields[:-1] + [T.StructField(m, T.LongType()) for m in MEASURES])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measure(part) for part in slices(batch.column(len(keep)))]
            found = np.concatenate(rows) if rows else np.zeros((0, len(MEASURES)), np.int64)
            arrays = [batch.column(i) for i in range(len(keep))] + [pa.array(c) for c in found.T]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return source.mapInArrow(run, schema)


def _ratios() -> dict[str, Column]:
    """What is compared between documents; each grows as quality falls, but for word length, which has two sides and is compared by its logarithm."""
    per = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    return {
        "word_length": F.log(per("word_chars", "n_words")), "symbols": per("n_symbols", "word_chars"),
        "repeats": per("n_repeat_words", "n_words"), "repeated_lines": per("n_dup_lines", "n_words"),
    }


#: The share of a group's documents beyond the outer quantile that tells how far its values usually spread.
#: Heavy repetition has been rejected before, so that its quantile can lie further out.
OUTER = {"word_length": 0.1, "symbols": 0.1, "repeats": 0.02, "repeated_lines": 0.02}

#: Least spread that a group is taken to have, so that a uniform source doesn't reject every small departure.
SLACK = {"word_length": 0.02, "symbols": 0.005, "repeats": 0.02, "repeated_lines": 0.002}


def learn_fences(measured: DataFrame, groups: list[str], reach: float, slack: dict[str, float], min_group: int) -> DataFrame:
    """Bounds per group and for each wider group: level 0 is the full group, the last level the whole corpus.

    A bound lies ``reach`` times as far from the group's median as its outer quantile.
    """
    ratios = _ratios()
    sketches = measured.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(r).alias(k) for k, r in ratios.items()]
    )
    levels = []
    for level in range(len(groups) + 1):
        own = groups[: len(groups) - level]
        merged = sketches.groupBy(*own) if own else sketches.groupBy()
        merged = merged.agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(k).alias(k) for k in ratios])
        levels.append(merged.select(
            F.lit(level).alias("level"), *[F.col(g) if g in own else F.lit(None).cast(measured.schema[g].dataType).alias(g) for g in groups], "n", *ratios
        ))
    every = levels[0]
    for more in levels[1:]:
        every = every.unionByName(more)
    at = lambda k, q: F.kll_sketch_get_quantile_double(k, F.lit(q))

    def bound(k: str, side: int) -> Column:
        outer = at(k, 1 - OUTER[k] if side > 0 else OUTER[k])
        return at(k, 0.5) + side * reach * F.greatest(side * (outer - at(k, 0.5)), F.lit(float(slack[k])))

    return every.where(F.col("n") >= min_group).select(
        "level", *groups, *[bound(k, 1).alias(f"{k}_max") for k in ratios], bound("word_length", -1).alias("word_length_min")
    )


def quality_verdicts(
    docs: DataFrame, keep: list[str], text: str = "text", groups: tuple[str, ...] = ("lang", "source"),
    reach: float = 5.0, min_group: int = 100, slack: dict[str, float] | None = None,
) -> DataFrame:
    """Measures and verdict for every row: ``base_failed`` and ``kept``, after the columns ``keep``.

    ``base_failed``: fewer than 20 words, or over 30 % of the words in windows
    of 8 words that the text has twice. ``kept``: not so, and no ratio lies
    ``reach`` times further from its group's median than the group's outer
    quantile. Null groups
    are groups of their own; repeated rows each get a verdict; a null or empty
    text has no words and so fails.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    own = _measured(docs, keep, text, groups).checkpoint()
    judged = _judge(own, _fences(own, len(groups), reach, slack, min_group))
    return judged.select(*[F.col(f"k{i}").alias(c) for i, c in enumerate(keep)], *MEASURES, "base_failed", "kept")


def keep_good(
    docs: DataFrame, text: str = "text", groups: tuple[str, ...] = ("lang", "source"),
    reach: float = 5.0, min_group: int = 100, slack: dict[str, float] | None = None,
) -> DataFrame:
    """The rows that ``quality_verdicts`` keeps, with all their columns.

    Texts are measured a second time to be judged, which is cheaper than to
    send them through a join with their verdicts.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    fences = _fences(_measured(docs, [], text, groups), len(groups), reach, slack, min_group)
    judged = _judge(_measured(docs, docs.columns, text, groups), fences).where("kept")
    return judged.select(*[F.col(f"k{i}").alias(c) for i, c in enumerate(docs.columns)])


def _measured(docs: DataFrame, keep: list[str], text: str, groups: tuple[str, ...]) -> DataFrame:
    """Columns k0.. (those to keep), g0.. (the groups), the measures and base_failed."""
    named = docs.select(*[F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(keep)], *[F.col(f"`{g}`").alias(f"g{i}") for i, g in enumerate(groups)], F.col(f"`{text}`").alias("text"))
    columns = named.columns[:-1]
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PCT * F.col("n_words"))
    return measures(named, columns).toDF(*columns, *MEASURES).withColumn("base_failed", base)


def _fences(own: DataFrame, groups: int, reach: float, slack: dict[str, float] | None, min_group: int) -> DataFrame:
    """Checkpointed, because sketches aren't the same in every run: each document must meet the same bounds, also in a task that is run again."""
    return learn_fences(own.where(~F.col("base_failed")), [f"g{i}" for i in range(groups)], reach, slack or SLACK, min_group).checkpoint()


def _judge(own: DataFrame, fences: DataFrame) -> DataFrame:
    """Add ``kept``, by the fence of the narrowest group that has one."""
    names = [c for c in fences.columns if c.startswith("g")]
    bounds = [c for c in fences.columns if c.endswith(("_max", "_min"))]
    judged = own
    for level in range(len(names) + 1):
        on = names[: len(names) - level]
        here = fences.where(F.col("level") == level).select(*[F.col(g).alias(f"_{g}") for g in on], F.struct(*bounds).alias(f"_fence{level}"))
        match = F.lit(True)
        for g in on:
            match = match & F.col(g).eqNullSafe(F.col(f"_{g}"))
        judged = judged.join(here, match, "left").drop(*[f"_{g}" for g in on])
    judged = judged.withColumn("_fence", F.coalesce(*[F.col(f"_fence{i}") for i in range(len(names) + 1)]))
    odd = _ratios()["word_length"] < F.col("_fence.word_length_min")
    for k, ratio in _ratios().items():
        odd = odd | (ratio > F.col(f"_fence.{k}_max"))
    return judged.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(odd, F.lit(False)))
