"""Languages of a document as a mixture, from n-gram likelihoods.

The model is a table of letter n-gram frequencies per language, counted over
all labelled documents. A document's words are taken to come from several
languages in unknown proportions. Expectation-maximisation estimates them:
each word is shared out among the languages by likelihood times proportion,
and the shares give the next proportions. The set of languages is the one with
the best likelihood less a penalty for each further language, so that a few
foreign words don't make a text bilingual.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.textbuf import SLICE_BYTES, ByteHash, Slice, runs, slices

GRAM = 4
#: Hashed n-grams; the model has at most so many numbers for each language.
BUCKETS = 1 << 15
UNDETERMINED = "und"

_BYTES = np.arange(256)
LETTER = ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 0x80)
#: Letters in lower case (ASCII), everything else a space.
PLAIN = np.where(LETTER, np.where(_BYTES < 0x80, _BYTES | 0x20, _BYTES), 0x20).astype(np.uint8)


def word_grams(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(n-gram bucket by position, first position of each word, document of each word).

    A word's n-grams start at each of its bytes and may end in the text after
    it, so that word ends are seen too.
    """
    plain = PLAIN[part.data]
    start, _, doc = runs(plain != 0x20, part.offsets)
    padded = np.concatenate([plain, np.full(GRAM - 1, 0x20, np.uint8)])
    return (ByteHash(padded).windows(GRAM) % np.uint64(BUCKETS)).astype(np.int64), start, doc


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and their n-gram log-probabilities, from every row with a language."""
    source = docs.where(F.col(f"`{lang}`").isNotNull()).select(F.col(f"`{lang}`").cast("string").alias("lang"), F.col(f"`{text}`").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column(0).to_pylist()
            for part in slices(batch.column(1)):
                grams, _, _ = word_grams(part)
                inside = PLAIN[part.data] != 0x20
                for name in {*names[part.first : part.last]}:
                    own = np.repeat([n == name for n in names[part.first : part.last]], np.diff(part.offsets))
                    counts = np.bincount(grams[own & inside], minlength=BUCKETS)
                    total[name] = total[name] + counts if name in total else counts
        for name, counts in total.items():
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * some.size, pa.string()), pa.array(some), pa.array(counts[some])], names=["lang", "gram", "n"])

    counted = source.mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = counted.toPandas()  # at most BUCKETS rows for each language
    names = sorted(table["lang"].unique())
    counts = np.full((len(names), BUCKETS), 0.5)
    counts[np.searchsorted(names, table["lang"]) if names else [], table["gram"].to_numpy(np.int64)] += table["n"].to_numpy(np.float64)
    return names, np.log(counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32)


def _fit(weight: np.ndarray, doc: np.ndarray, first: np.ndarray, share: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Proportions and log-likelihood (relative to each word's best language) of each document."""
    n = np.diff(np.append(first, doc.size))[:, None]
    for _ in range(rounds):
        own = weight * share[doc]
        own /= np.maximum(own.sum(axis=1, keepdims=True), 1e-30)
        share = np.add.reduceat(own, first, axis=0) / n
    fit = np.log(np.maximum((weight * share[doc]).sum(axis=1), 1e-30))
    return share, np.add.reduceat(fit, first)


def infer(part: Slice, model: np.ndarray, rounds: int, penalty: float) -> np.ndarray:
    """Language proportions of each document of the slice; zero for languages not in its set."""
    langs = model.shape[1]
    out = np.zeros((part.rows, langs))
    grams, start, doc = word_grams(part)
    if not start.size or not langs:
        return out
    scores = model[grams]
    scores[PLAIN[part.data] == 0x20] = 0
    word = np.add.reduceat(scores, start, axis=0)
    weight = np.exp(word - word.max(axis=1, keepdims=True)).astype(np.float64)
    present, first = np.unique(doc, return_index=True)
    doc = np.searchsorted(present, doc)
    share, _ = _fit(weight, doc, first, np.full((present.size, langs), 1.0 / langs), rounds)
    place = np.argsort(np.argsort(-share, axis=1, kind="stable"), axis=1)
    cost = penalty * np.log(np.diff(np.append(first, doc.size)) + 1.0)
    best, chosen = np.full(present.size, -np.inf), np.zeros_like(share)
    for size in range(1, langs + 1):
        own = np.where(place < size, share + 1e-6, 0.0)
        own, fit = _fit(weight, doc, first, own / own.sum(axis=1, keepdims=True), 3 if size > 1 else 0)
        fit -= cost * size
        better = fit > best
        best[better], chosen[better] = fit[better], own[better]
    out[present] = chosen
    return out


def detect_languages(
    docs: DataFrame, model: tuple[list[str], np.ndarray], keep: list[str], text: str = "text",
    rounds: int = 8, penalty: float = 2.0,
) -> DataFrame:
    """The columns ``keep``, then ``languages`` (array of language and share, largest first), ``lang_pred`` and ``score``.

    A text that is null or has no letter, or any text if the model knows no
    language, gets ``und`` with score 0. The penalty alone bounds how many
    languages a document has.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    has_letter = F.coalesce(F.col(f"`{text}`").rlike(r"\p{L}"), F.lit(False))
    source = docs.select(*[F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(keep)], F.when(has_letter, F.col(f"`{text}`")).alias("text"))
    kinds = ", ".join(f"k{i} {source.schema[i].dataType.simpleString()}" for i in range(len(keep)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, table = shared.value
        for batch in batches:
            for part in slices(batch.column(len(keep)), max(1 << 14, SLICE_BYTES * 4 // max(4, len(names)))):
                shares = infer(part, table, rounds, penalty)
                found = [[{"lang": names[i], "share": row[i]} for i in np.argsort(-row, kind="stable") if row[i] > 0] for row in shares]
                kept = [c.slice(part.first, part.rows) for c in batch.columns[: len(keep)]]
                kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
                yield pa.RecordBatch.from_arrays([*kept, pa.array(found, kind)], names=[*[f"k{i}" for i in range(len(keep))], "languages"])

    out = source.mapInArrow(run, f"{kinds}, languages array<struct<lang:string,share:double>>")
    first: Column = F.get("languages", F.lit(0))
    return out.select(
        *[F.col(f"k{i}").alias(c) for i, c in enumerate(keep)], "languages",
        F.coalesce(first["lang"], F.lit(UNDETERMINED)).alias("lang_pred"),
        F.least(F.coalesce(first["share"], F.lit(0.0)), F.lit(1.0)).alias("score"),
    )
