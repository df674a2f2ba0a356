"""Joining texts by how many words they share, without comparing all pairs.

Two sets that have ``c`` or more words in common share at least ``k`` of their
rarest words, for any ``k`` up to ``c``: those among the ``n - c + k`` rarest of
a set of ``n`` words. Sets are therefore listed under every choice of ``k`` of
these words. Few sets have three words in common by chance, so lists stay short
even where every single word is frequent. Similar sets also have similar sizes,
so lists are looked up by words and size together.

Equal sets are compared once, however many texts have them.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word in a larger share of the sets than this is frequent; so there are few frequent words.
FREQUENT = 1 / 1000


def word_set(*texts: Column | str) -> Column:
    """The distinct lower-case words of several texts together, sorted; words end at blanks, tabs and line breaks."""
    words = F.split(F.lower(F.concat_ws(" ", *texts)), r"[ \t\r\n]+")
    return F.array_sort(F.array_distinct(F.filter(words, lambda w: w != F.lit(""))))


def _rarest_first(sets: DataFrame, both: DataFrame) -> DataFrame:
    """Add ``order``: the words of each set, those that few sets of ``both`` have first.

    Only frequent words are told apart by their counts. At most
    ``average size / FREQUENT`` words are frequent, so their table is small.
    """
    words = both.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    frequent = words.where(F.col("n") > FREQUENT * both.count())
    told = sets.select("words", F.explode("words").alias("word")).join(F.broadcast(frequent), "word", "left")
    order = F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word")))
    return told.groupBy("words").agg(F.transform(order, lambda x: x["word"]).alias("order"))


def _words_together(size: Column, t: Column) -> Column:
    """How many common words to look up at once for sets of ``size`` words: up to 3, while that gives some 200 combinations at most."""
    spare = size * (1 - t) / t
    most = F.when(spare + 3 <= 12, 3).when(spare + 2 <= 20, 2).otherwise(1)
    return F.least(most, F.ceil(t * size)).cast("int")


def _choices(together: int, places: int) -> list[list[int]]:
    """Every choice of ``together`` of the first places; those within fewer places come first."""
    return sorted((list(c) for c in itertools.combinations(range(places), together)), key=lambda c: c[::-1])


def _places(prefix: Column, together: Column) -> Column:
    """One array of places for every choice of ``together`` of the first ``prefix`` places."""
    three, two = (F.array(*[F.array(*map(F.lit, c)) for c in _choices(*most)]) for most in ((3, 12), (2, 20)))
    threes, twos = prefix * (prefix - 1) * (prefix - 2) / 6, prefix * (prefix - 1) / 2
    single = F.transform(F.sequence(F.lit(0), prefix - 1), lambda i: F.array(i))
    return F.when(together == 3, F.slice(three, 1, threes.cast("int"))).when(together == 2, F.slice(two, 1, twos.cast("int"))).otherwise(single)


def similar_sets(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """(left_words, right_words, similarity) of all pairs of distinct word sets that reach the threshold.

    Both inputs have a column ``words`` as :func:`word_set` gives it. Empty and
    null sets are similar to nothing.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    left, right = (side.where(F.size("words") > 0).select("words").distinct() for side in (left, right))
    both = left.unionByName(right)
    # A little less than the threshold, so that rounding never loses a pair; similarity itself decides in the end.
    t = F.lit(threshold - 1e-9)
    n = F.size("words")

    def listed(side: DataFrame, name: str, common: Column) -> DataFrame:
        together = _words_together(F.col("size"), t)
        placed = side.withColumn("at", F.explode(_places((n - common + together).cast("int"), together)))
        # Other words with the same hash are told apart when the sets are compared.
        key = F.xxhash64(*[F.get("order", F.get("at", F.lit(i))) for i in range(3)])
        return placed.select(F.col("words").alias(name), "size", key.alias("key"))

    sizes = F.sequence(F.ceil(t * n), F.floor(n / t))
    asked = _rarest_first(left, both).withColumn("size", F.explode(sizes))
    asked = listed(asked, "left_words", F.ceil(t * (n + F.col("size")) / (1 + t)))
    found = listed(_rarest_first(right, both).withColumn("size", n.cast("bigint")), "right_words", F.ceil(t * n))
    # Keys are many times the sets, and small only while compressed: never to be broadcast.
    pairs = asked.join(found.hint("merge"), ["key", "size"])
    common = F.size(F.array_intersect("left_words", "right_words"))
    similarity = common / (F.size("left_words") + F.size("right_words") - common)
    scored = pairs.select("left_words", "right_words", similarity.alias("similarity")).where(F.col("similarity") >= threshold)
    return scored.distinct()
