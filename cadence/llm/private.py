"""Personal data in texts: fixed patterns, and secrets found by weak supervision.

E-mail addresses, IP addresses, card and phone numbers follow fixed patterns
and checks. Passwords, keys and tokens follow none, so several rough labelers
vote on every long word that mixes letters and digits, and on whatever is
assigned to the name of a secret: patterns of the word, a gazetteer of the
names that secrets go by, and the signs around it.
Expectation-maximisation over the counts of their vote patterns estimates how
reliable each labeler is, without labelled data. The words, weighted by the
resulting probabilities, then train the classifier that decides; it judges
what a word looks like and where it stands, so it also finds secrets that no
gazetteer entry announces. On what is assigned to the name of a secret the
votes decide too, as a password may look like any word.

All work on texts and words is done by DataFrame functions. The driver gets
vote patterns and feature values with their counts: at most 81 and about 60
rows, whatever the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.session import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone", "secret")

# Each pattern may begin only where the leftmost match could: at the start of a run or where the last match ended.
# With possessive quantifiers, a long run is then read once instead of from each of its characters.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9][0-9 -]++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: A space or hyphen that doesn't stand between two digits, and so can't be part of a card number.
LOOSE_SIGN = r"(?<![0-9])[ -]|[ -](?![0-9])"
WORD = r"(?<![A-Za-z0-9+/_-])(?=[+/_-]*+(?:[A-Za-z]++[+/_-]*+)*+[0-9])[A-Za-z0-9+/_-]{10,}+"

_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
VALID_IP = rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$"

#: Names that secrets are given in configuration files and messages.
SECRET_NAMES = ("password", "passwd", "pwd", "passphrase", "token", "secret", "api_key", "apikey", "api-key", "access_key", "private_key", "auth", "bearer", "credential")
#: Names of codes that anyone may see.
PUBLIC_NAMES = ("isbn", "issn", "doi", "version", "sha1", "sha256", "md5", "commit", "serial", "model", "part", "ref", "http", "https", "www")

#: The name of a secret with what precedes it in its word, and a sign of assignment.
#: The name may follow a lower-case letter if it starts with a capital, as in userPassword.
_ASSIGN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]*?(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))(?i:" + "|".join(SECRET_NAMES) + r")[\"']?\s*+[=:]\s*+"
#: What is assigned: all between quotes, or all up to a space without the punctuation that ends it.
ASSIGNED = _ASSIGN + r"""(?:"[^"\r\n]++(?=")|'[^'\r\n]++(?=')|["']?[^\s"]*[^\s"'.,;)\]}])"""

#: Matches gathered at a time.
GROUP = 256


def find_all(text: Column, pattern: str) -> Column:
    """Array of (start, end, value, before, after) of a pattern's matches; positions in characters, with the text between the matches."""
    values, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<struct<start:int,end:int,value:string,before:string,after:string>>)").alias("found"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        match = F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value"), F.right(pair["gap"], F.lit(24)).alias("before"), F.left(pair["next"], F.lit(1)).alias("after"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(match)).alias("found"))

    # One value fewer than there are gaps: the last pair has none.
    pairs = F.arrays_zip(gaps.alias("gap"), F.slice(gaps, 2, F.greatest(F.size(gaps), F.lit(1))).alias("next"), values.alias("value"))
    pairs = F.filter(pairs, lambda p: p["value"].isNotNull())

    def add(state: Column, some: Column) -> Column:
        more = F.aggregate(some, F.struct(state["at"].alias("at"), start["found"].alias("found")), step)
        return F.transform(F.array(more), lambda m: F.struct(m["at"].alias("at"), F.concat(state["found"], F.array(m["found"])).alias("found")))[0]

    # An array is copied for each match that is added to it, so the matches of long texts are gathered in groups first.
    groups = lambda all_pairs: F.transform(F.sequence(F.lit(0), F.floor(F.size(all_pairs) / GROUP).cast("int")), lambda i: F.slice(all_pairs, i * GROUP + 1, F.lit(GROUP)))
    none = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<array<struct<start:int,end:int,value:string,before:string,after:string>>>)").alias("found"))
    return F.transform(F.array(pairs), lambda p: F.when(F.size(p) <= GROUP, F.aggregate(p, start, step)["found"]).otherwise(F.aggregate(groups(p), none, add, lambda s: F.flatten(s["found"]))))[0]


def _kept(kind: str, text: Column, likely: Column, pattern: str, valid) -> Column:
    """Valid matches of one kind as (start, order of the kind, end); the pattern is tried only on texts where it may occur."""
    at = KINDS.index(kind)
    spans = F.transform(F.filter(find_all(text, pattern), lambda m: valid(m["value"])), lambda m: F.struct(m["start"].alias("start"), F.lit(at).alias("kind"), m["end"].alias("end")))
    return F.when(likely, spans).otherwise(F.expr("CAST(array() AS array<struct<start:int,kind:int,end:int>>)"))


def pattern_spans(text: Column) -> Column:
    """E-mail addresses, IP addresses, card and phone numbers, in order of their places."""
    digits = lambda v: F.regexp_replace(v, "[^0-9]", "")
    count = lambda v: F.length(digits(v))
    return F.array_sort(F.concat(
        _kept("email", text, F.contains(text, F.lit("@")), EMAIL, lambda v: F.lit(True)),
        _kept("ip", text, text.rlike(r"[0-9]\.[0-9]"), IP, lambda v: v.rlike(VALID_IP)),
        _kept("card", F.regexp_replace(text, LOOSE_SIGN, "_"), text.rlike("[0-9][0-9 -]{12}[0-9 -]"), CARD, lambda v: count(v).between(14, 19) & F.call_function("luhn_check", digits(v))),
        _kept("phone", text, text.rlike(r"\+[0-9]"), PHONE, lambda v: count(v).between(10, 15)),
    ))


def _candidates(text: Column) -> Column:
    """Words that may be secrets, like ``find_all``; ``assigned`` tells whether they are assigned to the name of one."""

    def word(m: Column) -> Column:
        lead = F.regexp_extract(m["value"], "^" + _ASSIGN + "[\"']?", 0)
        value = F.substr(m["value"], F.length(lead) + 1)
        return F.struct(
            (m["start"] + F.length(lead)).alias("start"), m["end"].alias("end"), value.alias("value"), F.right(F.concat(m["before"], lead), F.lit(24)).alias("before"),
            m["after"].alias("after"), (lead != "").alias("assigned"),
        )

    # Most texts assign nothing to the name of a secret, and a search for that is faster than the whole pattern.
    named = text.rlike("(?i)(?:" + "|".join(SECRET_NAMES) + r")[\"']?\s*+[=:]")
    return F.transform(F.when(named, find_all(text, f"{ASSIGNED}|{WORD}")).otherwise(find_all(text, WORD)), word)


def _votes(m: Column) -> Column:
    """What the labelers say of a word: 1 secret, 0 not, -1 no opinion; one character each, as 'a' (-1), 'n' or 'y'.

    The look of a word that is assigned to the name of a secret says nothing
    against it, unless a sentence goes on there, as in "The secret: never give
    up": then nothing is assigned.
    """
    value, before = m["value"], F.lower(m["before"])
    named = lambda names: before.rlike(r"(?:^|[^a-z])(?:" + "|".join(names) + r")[\"']?\s*(?:[=:]|is)?\s*[\"']?$")
    say = lambda yes: F.when(yes, "y").otherwise("n")
    looks = F.concat(
        say(F.length(F.regexp_replace(value, "[^0-9]", "")) >= 3),
        say(F.length(F.regexp_replace(value, "[A-Za-z]+|[0-9]+|[^A-Za-z0-9]+", "x")) >= 5),
    )
    told = F.concat(
        F.when(named(SECRET_NAMES), "y").when(named(PUBLIC_NAMES), "n").otherwise("a"),
        say(before.rlike(r"[=:]\s*[\"']?$")),
    )
    prose = value.rlike(r"^\p{L}+$") & before.rlike(r":\s+$") & (m["after"] == " ")
    return F.when(m["assigned"] & prose, "nnan").when(m["assigned"], F.concat(F.translate(looks, "n", "a"), F.lit("yy"))).otherwise(F.concat(looks, told))


def _features(m: Column) -> Column:
    """What the classifier sees of a word, as strings of which there are few; nothing of words that it doesn't judge."""
    value = m["value"]
    sort = lambda c: F.when(c == "", "edge").when(c.rlike(r"\s"), "space").when(c.rlike("[\"']"), "quote").when(c.rlike("[=:]"), "assign").otherwise("other")
    named = lambda name, v: F.concat(F.lit(name + ":"), v.cast("string"))
    seen = F.array(
        named("length", F.least(F.floor(F.length(value) / 6), F.lit(9))),
        named("digits", F.floor(8 * F.length(F.regexp_replace(value, "[^0-9]", "")) / F.length(value))),
        named("changes", F.least(F.length(F.regexp_replace(value, "[A-Za-z]+|[0-9]+|[^A-Za-z0-9]+", "x")), F.lit(12))),
        named("before", sort(F.right(m["before"], F.lit(1)))),
        named("after", sort(m["after"])),
        named("hex", value.rlike("^[0-9a-f]+$")),
    )
    return F.when(~m["assigned"] | value.rlike(f"^{WORD}$"), seen).otherwise(F.array().cast("array<string>"))


def reliabilities(patterns: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """Probability that a word with each vote pattern is a secret.

    Labelers are taken to err independently. Starts from the majority of the
    votes; each round re-estimates how each labeler votes on secrets and on
    other words, and from that the probabilities.
    """
    belief = {p: (p.count("y") + 0.5) / (p.count("y") + p.count("n") + 1) for p in patterns}
    for _ in range(rounds):
        prior = [1.0, 1.0]
        seen: dict[tuple[int, str, int], float] = {}
        for pattern, n in patterns.items():
            for secret, p in ((1, belief[pattern]), (0, 1 - belief[pattern])):
                prior[secret] += n * p
                for i, vote in enumerate(pattern):
                    seen[i, vote, secret] = seen.get((i, vote, secret), 0.0) + n * p
        for pattern in patterns:
            odds = math.log(prior[1] / prior[0])
            for i, vote in enumerate(pattern):
                odds += math.log((seen[i, vote, 1] + 0.1) / (prior[1] + 0.3)) - math.log((seen[i, vote, 0] + 0.1) / (prior[0] + 0.3))
            belief[pattern] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return belief


def _number(values: dict[str, float], key: Column) -> Column:
    """The number that belongs to a string, 0 for others."""
    if not values:
        return F.lit(0.0)
    table = F.create_map(*[F.lit(x) for pair in values.items() for x in pair])
    return F.coalesce(F.try_element_at(table, key), F.lit(0.0))


def find_private(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, base, spans) of every row: arrays of (start, kind, end), kind as a place in KINDS, in order of start and kind.

    ``base`` has the spans of fixed patterns; ``spans`` also has the secrets.
    What is assigned to the name of a secret is one up to its end, also if it
    holds such a span; other secrets never overlap those. Null and empty texts have none; repeated rows
    are judged each. Without any candidate word there is nothing to learn from
    and no secret.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    within = lambda m: F.exists("base", lambda b: (b["start"] <= m["start"]) & (m["end"] <= b["end"]))
    touched = lambda m: F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"]))
    clear = lambda m: F.when(m["assigned"], ~within(m)).otherwise(m["value"].rlike("[A-Za-z]") & ~touched(m))
    words = F.transform(F.filter("words", clear), lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), m["assigned"].alias("assigned"), _votes(m).alias("votes"), _features(m).alias("features")))
    found = (
        source.select("doc_id", pattern_spans(F.col("text")).alias("base"), _candidates(F.col("text")).alias("words"))
        .select("doc_id", "base", words.alias("words"))
        .checkpoint()
    )
    each = found.select(F.explode("words").alias("w"))
    belief = reliabilities({r.votes: r.n for r in each.groupBy("w.votes").agg(F.count(F.lit(1)).alias("n")).collect()})
    if not belief:
        return found.select("doc_id", "base", F.col("base").alias("spans"))
    p = _number(belief, F.col("w.votes"))
    learned = each.where(F.size("w.features") > 0).select(p.alias("p"), F.explode(F.concat(F.array(F.lit("all")), "w.features")).alias("f")).groupBy("f").agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).collect()
    yes, no = next(((r.yes, r.no) for r in learned if r.f == "all"), (0.0, 0.0))
    weight = {r.f: math.log((r.yes + 0.5) / (yes + 1)) - math.log((r.no + 0.5) / (no + 1)) for r in learned if r.f != "all"}
    prior = math.log((yes + 1) / (no + 1))
    score = lambda w: F.aggregate(w["features"], F.lit(prior), lambda s, f: s + _number(weight, f))
    secret = lambda w: (w["assigned"] & (_number(belief, w["votes"]) > 0.5)) | ((F.size(w["features"]) > 0) & (score(w) > 0))
    secrets = F.transform(F.filter("words", secret), lambda w: F.struct(w["start"].alias("start"), F.lit(KINDS.index("secret")).alias("kind"), w["end"].alias("end")))
    return found.select("doc_id", "base", F.array_sort(F.concat("base", secrets)).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans written as kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans are removed as one, named by the first."""
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        new = F.concat(state["out"], F.substr(text, state["at"] + 1, span["start"] - state["at"]), F.get(names, span["kind"]))
        free = span["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(free, new).otherwise(state["out"]).alias("out"))

    return F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substr(text, s["at"] + 1)))
