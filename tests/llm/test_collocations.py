"""Collocations against a plain count of all phrases, with odd rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from sketchwatch.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n string, size string"


def _plain(rows, most_words, least, within, top):
    counts, total, found = {}, Counter(), []
    for text, lang in rows:
        lang = lang or "und"
        own = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            own.update(tuple(words[i:i + k]) for k in range(1, most_words + 1) for i in range(len(words) - k + 1))
    for lang, own in counts.items():
        some = []
        wide = [(p, a) for p, a in own.items() if len(p) > 1 and a >= least]
        for p, a in wide:
            if any(len(q) > len(p) and 100 * b >= within * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in wide):
                continue
            score, _, l, r = min((1_000_000 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            some.append((-score, -a, " ".join(p).encode("utf-8", "surrogatepass"), l, r))
        found += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(some)[:top])]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["the", "The", "of", "new", "york", "city", "é", "ÉA", "a\x1cb", "x", "y", "z", "\U0001F600", "！"]
    texts = [("".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", ","]) for _ in range(rng.randrange(60))),
              rng.choice(["en", "en", "fr", None])) for _ in range(150)]
    # Null, empty and very repetitive texts are made up for the test.
    return texts + [(None, "en"), ("", "de"), (" \t\n", "it"), ("new york city " * 300, "en"), ("ha " * 5_000, "fr"), ("." * 99, None)]


@pytest.mark.parametrize("most_words,least,within,top", [(3, 10, 50, 2_000), (2, 3, 50, 7), (5, 4, 80, 50)])
def test_equal_to_a_plain_count(spark, rows, monkeypatch, most_words, least, within, top):
    monkeypatch.setattr(collocations, "_PART", 500)
    docs = spark.createDataFrame([(i, *row, "", "", "") for i, row in enumerate(rows)], SCHEMA)
    found = collocations.collocations(docs, most_words, least, within, top).collect()
    assert sorted(map(tuple, found)) == _plain(rows, most_words, least, within, top)


def test_full_tries_lose_no_phrase(rows):
    for size in (1, 2, 3):
        counter, found, plain = collocations.Counter(size, None, full=40, vocabulary=9), Counter(), Counter()
        for text, _ in rows:
            for run in counter.count("en", [(text or "").encode()]):
                for phrase, n in zip(run["phrase"].to_pylist(), run["n"].to_pylist()):
                    found[phrase] += n
        for run in counter.rest():
            found.update(dict(zip(run["phrase"].to_pylist(), run["n"].to_pylist())))
        for text, _ in rows:
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
                words = re.findall(r"[^\x20\x09]+", piece)
                plain.update(" ".join(words[i:i + size]) for i in range(len(words) - size + 1))
        found.pop(None, None)
        assert found == plain


def test_word_ids_that_start_anew_within_a_text(monkeypatch):
    monkeypatch.setattr(collocations, "_PART", 200)
    words = [f"w{i}" for i in range(2_000)]
    every = np.full(1 << 23, 255, dtype=np.uint8)
    for size in (1, 2, 3):
        counter, found = collocations.Counter(size, every if size > 1 else None, vocabulary=110), Counter()
        for run in [*counter.count("en", [" ".join(words).encode()]), *counter.rest()]:
            found.update(dict(zip(run["phrase"].to_pylist(), run["n"].to_pylist())))
        assert size > 1 or found.pop(None) == 2_000
        assert found == {" ".join(words[i:i + size]): 1 for i in range(len(words) - size + 1)}


def test_containers_burst_between_words():
    trie, rng, plain = collocations.Trie(bits=8, size=3, burst=20), np.random.default_rng(1), Counter()
    for _ in range(30):
        # One leading word has most phrases.
        keys = np.where(rng.random(50) < 0.7, 5, rng.integers(1, 200, 50)) << 16 | rng.integers(1, 200, 50) << 8 | rng.integers(1, 3, 50)
        keys, counts = np.unique(keys, return_counts=True)
        plain.update(dict(zip(keys.tolist(), counts.tolist())))
        trie.add(keys, counts)
    assert max(map(len, trie.containers)) <= 20 and len(trie) == len(plain)
    runs = list(trie.spill(0))
    assert all((np.diff(keys) > 0).all() for keys, _ in runs) and len(trie) == 0
    assert {k: n for keys, counts in runs for k, n in zip(keys.tolist(), counts.tolist())} == plain


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
