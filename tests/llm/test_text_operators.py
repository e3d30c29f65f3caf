"""Operators on texts against plain versions, with odd rows: null, empty, repeated, long."""

import os
import random
import re
import tracemalloc

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from sketchwatch.llm import (bytepairs, chat, decontaminate, factors, lines, neardup, quality, suffixes, toxicity, urls)

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, id string, print string"


def _prose(rng, n):
    return " ".join(rng.choice(["al", "be", "cor", "dun", "é"]) + rng.choice("xyzwv") + str(rng.randrange(99)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    base = [_prose(rng, rng.randrange(30, 200)) for _ in range(12)]
    shared = _prose(rng, 90)
    texts = base + [base[3], base[3], base[4].replace(" ", "  ", 1), shared, "x " + shared + " y",
                    f"{base[5][:300]}\n{shared}\n{base[6][:200]}", "ab " * 400, "#" * 900, None, "", " \n\t ", "é" * 500]
    return [(i, text, "en", "a", "clash", "clash", "clash") for i, text in enumerate(texts)] + [
        (None, base[7], None, None, None, None, None), (3, base[3], "en", "a", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("members", [32_000, 2])
def test_repeated_bytes_equal_a_search_of_all_strings(docs, rows, members):
    texts = [(row[1] or "").encode() for row in rows]
    seen = {}
    for text in texts:
        for i in range(len(text) - 399):
            seen[text[i:i + 400]] = seen.get(text[i:i + 400], 0) + 1
    expected = []
    for text in texts:
        hit = bytearray(len(text))
        for i in range(len(text) - 399):
            if seen[text[i:i + 400]] > 1:
                hit[i:i + 400] = b"\1" * 400
        expected.append((len(text), bytes(b for b, h in zip(text, hit) if not h)))
    found = [(r.n_bytes, bytes(r.kept)) for r in suffixes.drop_repeated_bytes(docs, members=members).collect()]
    assert sorted(found) == sorted(expected)


@pytest.mark.parametrize("members", [32_000, 2])
def test_earlier_passages_equal_a_search_of_all_windows(docs, rows, members):
    words = [(row[0] if row[0] is not None else 1 << 62, (row[1] or "").split()) for row in rows]
    first = {}
    for id_, text in words:
        for i in range(len(text) - 49):
            key = tuple(text[i:i + 50])
            first[key] = min(first.get(key, id_), id_)
    expected = []
    for id_, text in words:
        gone = {j for i in range(len(text) - 49) if first[tuple(text[i:i + 50])] < id_ for j in range(i, i + 50)}
        expected.append((len(text), " ".join(w for j, w in enumerate(text) if j not in gone)))
    found = [(r.n_words, r.kept) for r in factors.drop_earlier_passages(docs, members=members).collect()]
    assert sorted(found) == sorted(expected)


def test_lines_one_word_apart_go_and_the_earliest_stays(spark):
    line = "one two three four five six seven"
    texts = [line, line + "\nnew line that nobody else has written", "one two three 4 five six seven\nshort", "one two four five six seven",
             "one three two four five six seven", "one 2 three 4 five 6 seven", None, ""]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, line_counts string")
    kept = {r.doc_id: r for r in lines.drop_repeated_lines(docs).collect()}
    assert [kept[i].text for i in range(8)] == [
        line, "new line that nobody else has written", "short", "", "", "one 2 three 4 five 6 seven", None, ""]
    assert (kept[1].line_counts.n_equal, kept[2].line_counts.n_near) == (1, 1)


def test_equal_lines_go_whatever_their_number_of_words(spark):
    texts = ["All rights reserved.\n\n没有空格的一行文字\na\tb\tc", "new\n\nAll rights reserved.\n没有空格的一行文字\n \t\na\tb\tc\nAll rights kept."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: r for r in lines.drop_repeated_lines(docs).collect()}
    assert [kept[i].text for i in range(2)] == [texts[0], "new\n\n \t\nAll rights kept."]
    assert (kept[1].line_counts.n_equal, kept[1].line_counts.n_near) == (3, 0)


def test_near_copies_share_a_class(spark):
    rng = random.Random(1)
    base = [_prose(rng, 300) for _ in range(6)]
    near = base[2].split()
    near[150] = "changed"
    texts = base + [" ".join(near), base[1], "two words", "two  words", None, "", " "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in neardup.classes(docs).collect()}
    assert found == {i: i for i in range(13)} | {6: 2, 7: 1, 9: 8}


@pytest.mark.parametrize("block", [1_000, 16])
def test_families_within_a_bucket_equal_a_comparison_of_all_its_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(neardup, "BLOCK", block)
    rng = random.Random(7)

    def changed(words, n):
        out = list(words)
        for i in rng.sample(range(len(out)), n):
            out[i] = f"w{rng.randrange(10**9)}"
        return out

    template = _prose(rng, 400).split()
    families = [changed(template, 10) for _ in range(150)]
    texts = [" ".join(template)] + [" ".join(changed(family, 4)) for family in families for _ in range(2)]
    owners, prints, counts = neardup.counted(*neardup.shingles([text.encode() for text in texts]))
    keys = neardup.bands(neardup.signatures(owners, prints, counts, len(texts), neardup.BANDS * neardup.ROWS))
    bags = [(prints[owners == i], counts[owners == i]) for i in range(len(texts))]
    expected = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (keys[i] == keys[j]).any() and neardup.overlap(bags[i], bags[j]) >= neardup.SIMILARITY:
                low, high = sorted((expected[i], expected[j]))
                expected = [low if root == high else root for root in expected]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in neardup.classes(docs).collect()}
    assert len(set(expected)) > 100 and found == dict(enumerate(expected))


def test_signatures_estimate_weighted_similarity():
    a, b = b"a b c d e f g h i j k l m n o p", b"a b c d e f g h i j k l m n o p a b c d e f g h i j"
    owners, prints, counts = neardup.counted(*neardup.shingles([a, b]))
    found = neardup.signatures(owners, prints, counts, 2, 20_000)
    one, two = ((prints[owners == i], counts[owners == i]) for i in (0, 1))
    assert abs((found[0] == found[1]).mean() - neardup.overlap(one, two)) < 0.02


def test_token_ids_equal_the_public_library_and_decode_exactly(spark, docs, rows):
    ranks = bytepairs.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], bytepairs.RANK_FILE))
    public = tiktoken.Encoding("public", pat_str=bytepairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    odd = ["  a  b \n\n c", "don't'll  ", "\x1c \x1d a\x85b", " lead", "　a   b", "x\0 y", "aaaa" * 999]
    more = docs.select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    found = bytepairs.decode(bytepairs.encode(more, ranks), ranks).collect()
    texts = [row[1] or "" for row in rows] + odd
    assert sorted((r.ids, bytes(r.content)) for r in found) == sorted((public.encode_ordinary(t), t.encode()) for t in texts)


def test_benchmark_passages_are_found_with_offsets_in_any_number_of_blocks(spark):
    # Items and documents are made up for the test.
    item = "How many, if any, of the nine old mills still grind corn today?"
    bench = spark.createDataFrame([(1, item), (2, "Short one"), (3, None), (None, "x"), (1, item)], "item_id long, text string")
    docs = spark.createDataFrame([(1, "So: " + item.upper() + " None."), (2, "a short  ONE!"), (3, "shorty one"), (4, None), (5, "")],
                                 "doc_id long, text string")
    for size in (1 << 20, 20):
        found = {r.doc_id: r for r in decontaminate.find_passages(docs, bench, block_bytes=size).collect()}
        assert {i: r["items"] for i, r in found.items()} == {1: ["1"], 2: ["2"], 3: [], 4: [], 5: []}
        assert (found[1].n_words, [tuple(r) for r in found[1].hits], [tuple(r) for r in found[1].spans]) == (15, [(1, 14)], [(4, 66)])


def test_quality_measures(spark, docs, rows):
    found = sorted((r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in quality.judge(docs).collect())
    expected = []
    for row in rows:
        text = row[1] or ""
        words, seen = text.split(), {}
        for i in range(len(words) - 7):
            seen.setdefault(tuple(words[i:i + 8]), []).append(i)
        repeated = {j for at in seen.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
        used = [line for line in text.split("\n") if line.strip()]
        expected.append((len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(used) - len(set(used)), len(repeated)))
    assert found == sorted(expected)


def test_toxicity_learns_words_and_reads_clauses(spark):
    # Insults and labels are made up for the test.
    rng = random.Random(2)
    texts = [(i, _prose(rng, 60) + (f". you grubnok{rng.choice('abcdef')} you. " if i % 3 == 0 else ". ") + _prose(rng, 20), int(i % 3 == 0))
             for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    scored = toxicity.score(docs, toxicity.fit(docs, docs.select("doc_id", "toxic"))).join(docs, "doc_id").where(
        toxicity.held_out(F.col("doc_id")))
    assert scored.where((F.col("score") >= toxicity.THRESHOLD) != (F.col("toxic") == 1)).count() == 0
    built = toxicity.lexicon({"idiot": 4.0})
    plain, denied = toxicity.evidence("You idiot", built), toxicity.evidence("You are not an idiot", built)
    assert plain > denied > toxicity.evidence("Nice. Bidiot. You", built) == 0 == toxicity.evidence(None, built)


def test_url_rules_and_templates(spark):
    pages = [(1, "http://A.org/x"), (2, "https://m.example.org/es/1?q=/"), (3, "x"), (4, None), (5, "http://q.com#/fr/"), (6, "http://q.com/de/2/")]
    pages += [(10 + i, f"http://bad.com/{'de' if i < 30 else 'en'}/{i}") for i in range(40)]
    found = {r.page_id: r for r in urls.judge(spark.createDataFrame(pages, "page_id long, url string")).collect()}
    assert [(found[i].host, found[i].path, found[i].rule) for i in range(1, 7)] == [
        ("a.org", "/x", "org/"), ("m.example.org", "/es/1", "example.org/es/"), ("", "", None), ("", "", None), ("q.com", "", None),
        ("q.com", "/de/2/", "com/de/")]
    assert found[45].rule is None and found[45].verdict == "block"


def test_conversations_become_legal_at_least_cost(spark):
    # The turns are made up for the test.
    turns = [(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", None), (2, 0, "assistant", "c"), (3, 0, "system", "d"),
             (3, 1, None, "e"), (None, None, "bot", ""), *((9, i, "user" if i % 2 == 0 else "assistant", "t") for i in range(3000))]
    out = chat.repair(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert len(out) == len(turns)
    steps = {(r.conv_id, r.turn): (r.role, r.action) for r in out}
    assert steps[1, 1] == ("user", "merge") and steps[2, 0] == ("assistant", "insert") and steps[3, 1] == ("user", "relabel")
    assert {r.action for r in out if r.conv_id == 9} == {"keep"}


def test_empty_tables_give_no_rows(spark, none):
    ranks = bytepairs.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], bytepairs.RANK_FILE))
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    for found in (suffixes.drop_repeated_bytes(none), factors.drop_earlier_passages(none), lines.drop_repeated_lines(none),
                  neardup.classes(none), bytepairs.encode(none, ranks), quality.judge(none), chat.repair(turns),
                  urls.judge(spark.createDataFrame([], "page_id long, url string")),
                  decontaminate.find_passages(none, spark.createDataFrame([], "item_id long, text string")),
                  toxicity.score(none, toxicity.fit(none, spark.createDataFrame([], "doc_id long, toxic int")))):
        assert found.count() == 0


def test_decoding_many_ids_takes_little_more_memory_than_their_bytes():
    decoder = bytepairs.Decoder({b"a": 0, b"bcd": 1, "é".encode(): 2})
    ids = np.tile(np.array([2, 0, 1, 1], dtype=np.int32), 250_000)
    tracemalloc.start()
    try:
        content = decoder.content(ids)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert content == "éabcdbcd".encode() * 250_000
    assert peak < 4 * len(content)
