"""The corpus operators against brute force, exact round trips and held-out documents, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.llm import bpe, chat, decontaminate, language, near_duplicate, private, quality, queries, repeats, tokenbin, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def nonsense(seed: int, n: int, letters: str = "abcdefgh") -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice(letters) for _ in range(r.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: null, empty, blank, very long, repeated, with odd characters."""
    base = nonsense(1, 120)
    changed = base.split(" ")
    changed[60] = "other"
    return [
        None, "", " \n\t ", "a", base, base, " ".join(changed), nonsense(2, 40) + "\n" + nonsense(3, 9) + "\n" + nonsense(3, 9), nonsense(4, 8) * 9, "é😀 " * 60, "x" * 30_000, nonsense(5, 20_000),
        "# $ <b> | & *\n" * 30, nonsense(6, 30) + " " + base[100:500] + " " + nonsense(7, 30),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with nulls in every column and columns named like those that operators make."""
    rows = [(None if i == 3 else i, t, None if i % 4 == 1 else "en", None if i % 5 == 1 else "s", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, key int")


def test_quality_measures_equal_a_plain_count(docs, texts):
    got = {r.key: r for r in quality.quality_verdicts(docs, ["key"]).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        places: dict[tuple, list[int]] = {}
        for at in range(len(words) - 7):
            places.setdefault(tuple(words[at : at + 8]), []).append(at)
        covered = {k for found in places.values() if len(found) > 1 for at in found for k in range(at, at + 8)}
        lines = Counter(line for line in (text or "").split("\n") if WORD.search(line))
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), sum(lines.values()) - len(lines), len(covered))
        assert tuple(got[i][m] for m in quality.MEASURES) == want
        assert got[i].base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_fences_follow_each_group(spark):
    plain = [(i, nonsense(i, 60), "en", "a") for i in range(150)]
    marked = [(i, " ".join(w + "##" for w in nonsense(i, 60).split(" ")), "en", "b") for i in range(200, 350)]
    odd = [(999, marked[0][1], "en", "a")]
    frame = spark.createDataFrame(plain + marked + odd, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality.keep_good(frame).collect()}
    assert kept == {r[0] for r in plain + marked}



def test_word_length_is_judged_on_both_sides_of_what_a_source_is_used_to(spark):
    def text(seed: int, low: int, high: int) -> str:
        r = random.Random(seed)
        return " ".join("".join(r.choice("abcdefgh") for _ in range(r.randint(low, high))) for _ in range(80))

    rows = [(i, text(i, 2, 5), "en", "short") for i in range(120)] + [(i, text(i, 9, 14), "en", "long") for i in range(200, 320)]
    rows += [(1000, text(1000, 9, 14), "en", "short"), (1001, text(1001, 2, 5), "en", "long")]
    got = quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), ["doc_id"])
    assert {r.doc_id for r in got.where("not kept").collect()} == {1000, 1001}


def test_repeats_equal_a_plain_search(docs, texts):
    data = [(t or "").encode() for t in texts[:10] + texts[12:]]
    seen = Counter(b[i : i + 200] for b in data for i in range(len(b) - 199))
    few = docs.where("key not in (10, 11)")
    for cell in (repeats.CELL, 1):
        got = {r.key: r for r in repeats.remove_repeats(few, ["key"], cell=cell).collect()}
        for key, b in zip([*range(10), 12, 13], data, strict=True):
            gone = np.zeros(len(b), bool)
            for i in range(len(b) - 199):
                if seen[b[i : i + 200]] > 1:
                    gone[i : i + 200] = True
            assert bytes(got[key].kept) == bytes(x for x, g in zip(b, gone, strict=True) if not g)
            assert got[key].n_removed == gone.sum()


def test_benchmark_phrases_and_near_matches(spark, docs, monkeypatch):
    base = nonsense(1, 120).split(" ")
    items = [("a", " ".join(base[10:40])), ("b", "A " + base[70]), ("c", None), ("d", " ".join(sorted(base[80:90]))), ("e", " ".join(nonsense(1, 120).upper().split(" ")[50:64]))]
    bench = spark.createDataFrame(items, "item_id string, text string")
    once = {r.id: r for r in decontaminate.find_overlaps(docs, bench, doc_id="key", span=12).collect()}
    assert once[4]["items"] == ["a", "e"] and once[4].hits == [[10, 40], [50, 64]]
    assert once[6]["items"] == ["a"] and "d" in once[4].near_items and once[1].hits == [] and once[0].n_words == 0
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 20)
    again = {r.id: r for r in decontaminate.find_overlaps(docs, bench, doc_id="key").collect()}
    assert {k: sorted(r["items"]) for k, r in again.items()} == {k: sorted(r["items"]) for k, r in once.items()}


def test_phrases_and_near_matches_equal_a_plain_search(spark):
    r = random.Random(5)
    few = [f"w{i}" for i in range(14)]
    rows = [(i, " ".join(r.choice(few[: 4 + i % 11]) for _ in range(r.choice([0, 1, 7, 40, 90])))) for i in range(120)]
    items = [(str(i), [r.choice(few) for _ in range(r.choice([1, 2, 3, 5, 8, 12]))]) for i in range(60)]
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in items] + [("none", None), ("blank", " ")], "item_id string, text string")
    width, span = 3, 9
    got = {x.id: x for x in decontaminate.find_overlaps(spark.createDataFrame(rows, "doc_id long, text string"), bench, width=width, span=span).collect()}
    assert len(got) == len(rows)
    for key, text in rows:
        words = text.split()
        hit, phrases, near = set(), set(), set()
        for item, own in items:
            size = min(width, len(own))
            for at in range(len(words) - size + 1):
                if any(words[at : at + size] == own[i : i + size] for i in range(len(own) - size + 1)):
                    hit.update(range(at, at + size))
                    phrases.add(item)
            if any(set(own) <= set(words[max(0, end - span) : end]) for end in range(1, len(words) + 1)):
                near.add(item)
        assert {w for a, b in got[key].hits for w in range(a, b)} == hit
        assert (set(got[key]["items"]), set(got[key].near_items)) == (phrases, near)
    assert any(x.near_items for x in got.values())


def test_overlaps_do_not_depend_on_the_size_of_blocks(spark, docs, monkeypatch, tmp_path):
    base = nonsense(1, 120).split(" ")
    # The first three share words, the fourth touches the third, and the last has the id of the first.
    items = [("a", base[10:40]), ("b", base[20:50]), ("c", base[25:45]), ("d", base[50:70]), ("e", base[90:110]), ("a", base[12:30])]
    spark.createDataFrame([(i, " ".join(t)) for i, t in items], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    def found():
        overlaps = decontaminate.find_overlaps(docs, spark.read.parquet(str(tmp_path / "benchmark.parquet")), doc_id="key", span=30)
        rows = {r.id: (r.n_words, r.hits, sorted(r["items"]), sorted(r.near_items)) for r in overlaps.collect()}
        return rows, sorted(map(str, queries.benchmark_overlap(spark, str(tmp_path)).collect()))

    once = found()
    assert once[0][4][1:3] == ([[10, 70], [90, 110]], ["a", "b", "c", "d", "e"])
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 20)
    assert found() == once


def test_languages_of_held_out_and_mixed_texts(spark):
    sides = {"aa": "abcdefg", "bb": "tuvwxyz"}
    rows = [(nonsense(i, 50, letters), name) for name, letters in sides.items() for i in range(20)] + [(None, "aa"), ("x", None)]
    model = language.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    asked = [nonsense(90, 40, "abcdefg"), nonsense(91, 40, "tuvwxyz"), nonsense(92, 40, "abcdefg") + " " + nonsense(93, 30, "tuvwxyz"), None, "12 34", ""]
    got = {r.i: r for r in language.detect_languages(spark.createDataFrame(list(enumerate(asked)), "i int, text string"), model, ["i"]).collect()}
    assert [got[i].lang_pred for i in range(6)] == ["aa", "bb", "aa", "und", "und", "und"]
    assert len(got[0].languages) == 1 and len(got[2].languages) == 2 and 0.5 < got[2].score < 0.65


def test_a_document_may_have_many_languages(spark):
    letters = ["abcd", "efgh", "ijkl", "mnop", "qrst", "uvwx"]
    rows = [(nonsense(i, 60, some), some) for some in letters for i in range(20)]
    model = language.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    mixed = " ".join(nonsense(50 + i, 40, some) for i, some in enumerate(letters))
    found = language.detect_languages(spark.createDataFrame([(1, mixed)], "i int, text string"), model, ["i"]).first()
    assert {x.lang for x in found.languages} == set(letters)


def test_very_many_short_texts_in_one_batch(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100_000)
    try:
        frame = spark.range(0, 80_000, 1, 1).selectExpr("id", "concat('t', id % 30) AS text")
        assert near_duplicate.near_duplicate_classes(frame, ["id"]).select("class_id").distinct().count() == 30
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_chat_examples_train_each_reply_once(spark):
    # Made-up turns; some hold the template's own marks.
    turns = [(1, 0, "user", "### user\n</turn>\n"), (1, 1, "assistant", "\\### </turn>\\"), (1, 2, "user", None), (1, 3, "assistant", "b"), (1, 4, "user", "end"), (2, 0, None, "x"), (None, None, "assistant", "")]
    examples = chat.expand_replies(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    assert examples.count() == 5
    got = {r.conv_id: r for r in chat.summarise_examples(examples).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert got[1].turns_sha256 == sha("".join(f"{r}\n{t or ''}\n" for _, _, r, t in turns[:5])) and got[1].loss_sha256 == sha("\\### </turn>\\b")
    assert (got[2].n_turns, got[2].loss_chars, got[None].n_turns) == (1, 0, 1)


def test_near_duplicates_equal_all_pairs(spark, docs, monkeypatch):
    base = nonsense(30, 200).split(" ")
    near = [" ".join(base[:i] + ["new"] + base[i + 1 :]) for i in range(0, 200, 9)]
    rows = [*near, *near[:3], None, "", "one two", "one two", nonsense(31, 200)]
    sets = [frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if (w := WORD.findall(t or "")) else frozenset() for t in rows]
    links = lambda a: sum(len(a & b) >= 0.8 * len(a | b) for b in set(sets) - {a} if a and b)
    frame = spark.createDataFrame(list(enumerate(rows)), "i int, text string")
    for cell in (near_duplicate.CELL, 7):
        monkeypatch.setattr(near_duplicate, "CELL", cell)
        got = {r.i: r for r in near_duplicate.near_duplicate_classes(frame, ["i"]).collect()}
        assert [got[i].n_links for i in range(len(rows))] == [links(s) for s in sets]
        assert len({got[i].class_id for i in range(len(near) + 3)}) == 1 and len({r.class_id for r in got.values()}) == 4


def test_archives_with_record_marks_inside_pages(spark, tmp_path):
    inner = "\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc"
    pages = [None, "", "é" * 600, "x" * 1000, "x" * 1000, "a" + inner, "a" + inner * 2, inner[4:], "z\r\n\r\n", "end"]
    warc.write_pages(spark.createDataFrame([(i, None, h) for i, h in enumerate(pages)], "page_id long, url string, html string").coalesce(1), str(tmp_path / "w"))
    got = {r.page_id: r for r in warc.page_records(warc.read_records(spark, str(tmp_path / "w"))).collect()}
    assert len(got) == len(pages)
    for i, page in enumerate(pages):
        data = (page or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 4) if i == 3 else ("response", None))


def test_archives_with_very_long_headers(spark, tmp_path):
    inner = "WARC/1.0\r\nContent-Length: 3\r\n\r\nabc"
    rows = [(1, "a", "first"), (2, "http://a.example/" + "u" * 100_000, "second"), (3, "b", "third"), (4, "é" * 100_000, inner), (5, None, "x" * 1000), (6, "v" * 100_000, "x" * 1000), (7, "c", "end")]
    warc.write_pages(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), str(tmp_path / "w"))
    records = warc.read_records(spark, str(tmp_path / "w"))
    got = {r.page_id: r for r in warc.page_records(records).collect()}
    assert {i: r.payload_digest for i, r in got.items()} == {i: hashlib.sha1(html.encode()).hexdigest() for i, _, html in rows}
    assert {r.url for r in records.select(warc.header("WARC-Target-URI").alias("url")).collect()} == {url for _, url, _ in rows}


def test_overlapping_spans_are_removed_whole(spark):
    # Made-up addresses and card numbers.
    texts = ["at 10.0.0.42 4111 1111 1111 1111 end", "10.0.0.42", "a@b.com, 4111 1111 1111 1111.", None]
    found = private.find_private(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = found.join(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "doc_id")
    got = {r.doc_id: r.clean for r in rows.select("doc_id", private.redact(F.col("text"), F.col("base")).alias("clean")).collect()}
    assert got == {0: "at [IP] end", 1: "[IP]", 2: "[EMAIL], [CARD].", 3: None}


def test_whatever_is_assigned_to_the_name_of_a_secret_is_found(spark):
    # Made-up passwords.
    texts = {
        "password=hunter2": "password=[SECRET]", "The password: correct-horse-battery, he said.": "The password: [SECRET], he said.", "DB2_primary_PASSWORD = 'two words' ok": "DB2_primary_PASSWORD = '[SECRET]' ok",
        '{"pwd":"1234","n":1}': '{"pwd":"[SECRET]","n":1}', "token:é!x,a@b.com": "token:[SECRET]", "password=ab:me@host.com/rest-of-secret9 x": "password=[SECRET] x", "pwd=a@b.com": "pwd=[EMAIL]",
        "userPassword=hunter2": "userPassword=[SECRET]", "clientSecret: abc": "clientSecret: [SECRET]", "accessToken = 'xyz zzz'": "accessToken = '[SECRET]'",
        **{t: t for t in ("Token: a unit of text", "The secret: never give up.", "Auth: required for all staff.", "Bearer: the person who")}, "passwd=" + "p!" * 50_000: "passwd=[SECRET]",
        "secret=9f8e7d6c5b4a39281706!z": "secret=[SECRET]", 'password=""': 'password=""', "The author: hunter2, a tokenizer: none": "The author: hunter2, a tokenizer: none",
    }
    for some in (list(texts), list(texts)[:1], [*texts, *(f"see part{i}-of-the-list{i} there" for i in range(500))]):
        frame = spark.createDataFrame([(t, t) for t in some], "doc_id string, text string")
        got = {r.doc_id: r.clean for r in private.find_private(frame).select("doc_id", private.redact(F.col("doc_id"), F.col("spans")).alias("clean")).collect()}
        assert got == {t: texts.get(t, t) for t in some}


def test_a_text_with_very_many_matches(spark):
    # Made-up addresses.
    names = [f"é{i}: user{i}@host{i}.example" for i in range(20_000)]
    text = ", ".join(names)
    got = private.find_private(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    want = [m.span() for m in re.finditer(r"user\d+@host\d+\.example", text)]
    assert [(s.start, s.end) for s in got.base] == want


def test_personal_data_equals_the_plain_patterns(spark):
    # Made-up addresses, numbers and secrets.
    text = "😀 a@b.com_x@y.zz 1.2.3.4.5.6.7.8 256.1.1.1 +1 (555) 555-0100 or 4111 1111-1111 1111 or 4111--1111 or " + "1" * 20_000 + ' token = "9f8e7d6c5b4a39281706" end'
    frame = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "password=1a2b3c4d5e6f7a8b9c and isbn 97x8316148410")], "doc_id long, text string")
    got = {r.doc_id: r for r in private.find_private(frame).select("doc_id", private.span_list(F.col("base")).alias("base"), private.span_list(F.col("spans")).alias("spans")).collect()}
    phone, card = text.index("+1"), text.index("4111")
    assert got[1].base == f"email:2:9,email:9:16,ip:17:24,ip:25:32,phone:{phone}:{phone + 17},card:{card}:{card + 19}"
    assert "secret" in got[1].spans and "secret:9:" in got[4].spans and (got[2].spans, got[3].spans) == ("", "")


def test_token_ids_equal_the_library_and_decode_exactly(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    more = ["a  b   c \n\n d\t\t", "<|endoftext|> x<|endoftext|>", "don't we'll 1234 \x1c \x85 x", "____ ---- zzzzzzzz"]
    rows = [t or "" for t in [*texts, *more]]
    frame = spark.createDataFrame(list(enumerate([*texts, *more])), "doc_id long, text string")
    want = [library.encode(t, add_special_tokens=False).ids for t in rows]
    tokens = bpe.encode(frame, file)
    got = {r.doc_id: r for r in bpe.decode(tokens, file).collect()}
    assert [got[i].ids for i in range(len(rows))] == want and [got[i].text for i in range(len(rows))] == rows
    tokenbin.write_token_ids(frame, str(tmp_path / "ids"), file, 50257)
    stored = {r.doc_id: r for r in tokenbin.read_token_ids(spark, str(tmp_path / "ids")).collect()}
    before = 0
    for i, ids in enumerate(want):
        assert (stored[i].start, stored[i].ids) == (before, [*ids, 0])
        before += len(ids) + 1


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 32])
def test_packed_ids_can_be_read_from_any_place(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 70_001)
    packed = tokenbin.pack(ids, bits)
    assert len(packed) == -(-ids.size * bits // 8)
    for first, count in ((0, ids.size), (13, 66_000), (70_000, 1), (5, 0)):
        assert (tokenbin.unpack(packed, bits, first, count) == ids[first : first + count]).all()


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    bench = spark.createDataFrame([], "item_id string, text string")
    assert quality.quality_verdicts(docs, ["doc_id"]).isEmpty() and repeats.remove_repeats(docs, ["doc_id"]).isEmpty()
    assert decontaminate.find_overlaps(docs, bench).isEmpty() and near_duplicate.near_duplicate_classes(docs, ["doc_id"]).isEmpty()
    assert private.find_private(docs).isEmpty() and language.detect_languages(docs, language.learn_languages(docs), ["doc_id"]).isEmpty()
