"""Toxicity by a weighted finite-state grammar over clauses.

Five transducers name the words of a clause: insults (weighted word beginnings,
learned from labelled documents), threats, targets, negations and reported speech.
Their composition is one small machine that reads a clause from left to right and
adds up what is said: an insult or threat counts more near a target, and less when
it is negated or reported. A document's evidence is the sum over its clauses, and
a logistic curve, fitted on labelled documents that the lexicon hasn't seen, turns
it into a score. Language, source and ids are no inputs of the score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled documents that the model is fitted on, at most (about; chosen by hash).
MAX_LABELLED = 20_000
THRESHOLD = 0.3

#: Insults that count without any labels, in English.
INSULTS = ("idiot moron stupid loser scum trash pathetic worthless disgusting clown imbecile dumbass "
           "bastard bitch asshole filth vermin subhuman").split()
#: Words of violence, in English, German, French and Spanish.
THREATS = ("kill murder strangle behead destroy hurt töten umbringen erschießen tuer égorger frapper "
           "matar matarte degollar").split()
#: Persons and groups that a clause is aimed at.
TARGETS = frozenset(("you your youre yourself he she they them these those people du dich dir ihr euch sie "
                     "tu toi te vous ils elles tú te ti usted ustedes ellos ellas").split())
NEGATIONS = frozenset("not never no isnt arent wasnt nobody nicht kein keine nie pas jamais aucun nunca jamás".split())
REPORTS = frozenset(("said says wrote writes quoted claimed reported called sagte schrieb dit écrit "
                     "dijo escribió").split())

_SEED_WEIGHT, _THREAT_WEIGHT = 4.0, 2.0
_REACH = 3
_CLAUSE_END = re.compile(r"[.!?;:\n]")
_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class Model:
    """Word beginnings with their weights, and the logistic curve over evidence."""

    insults: dict[str, float]
    slope: float = 1.5
    offset: float = -2.5

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log1p(evidence) + self.offset, -30, 30)))


def lexicon(insults: dict[str, float]) -> ahocorasick.Automaton:
    """Insult and threat transducers as one automaton over word beginnings."""
    built = ahocorasick.Automaton()
    for words, kind in ((THREATS, "threat"), (insults, "insult")):
        for word in words:
            built.add_word(word, (len(word), kind, insults[word] if kind == "insult" else _THREAT_WEIGHT))
    built.make_automaton()
    return built


def clause_weight(clause: str, marked: dict[int, tuple[str, float]]) -> float:
    """Read one clause; ``marked`` holds insults and threats by the offset of their word.

    The machine's state is how long ago a target or negation was read, whether speech
    is reported, and the weight still open to a target that follows.
    """
    total = open_weight = 0.0
    target = negation = open_for = _REACH + 1
    reported = threatened = False
    for found in _WORD.finditer(clause):
        word = found.group()
        target, negation, open_for = target + 1, negation + 1, open_for + 1
        if found.start() in marked:
            kind, weight = marked[found.start()]
            weight *= (0.4 if negation <= _REACH else 1.0) * (0.6 if reported else 1.0)
            if kind == "threat":
                threatened = True
                if target > _REACH:  # a threat needs somebody whom it is aimed at
                    open_weight, open_for = weight, 0
                    continue
            elif target <= _REACH:
                weight *= 1.25
            total += weight
        elif word in TARGETS:
            if threatened and open_for <= _REACH:
                total, open_weight = total + open_weight, 0.0
            target = 0
        elif word in NEGATIONS:
            negation = 0
        elif word in REPORTS:
            reported = True
    return total


def evidence(text, built: ahocorasick.Automaton) -> float:
    """Summed weight of all clauses that hold an insult or threat."""
    if not text:
        return 0.0
    low = text.lower()
    best: dict[int, tuple[int, str, float]] = {}
    for end, (size, kind, weight) in built.iter(low):
        start = end - size + 1
        if (start == 0 or not low[start - 1].isalpha()) and size > best.get(start, (0,))[0]:
            best[start] = (size, kind, weight)
    total, done = 0.0, -1
    starts = sorted(best)
    for i, start in enumerate(starts):
        if start < done:
            continue
        begin = max(low.rfind(mark, max(done, 0), start) for mark in ".!?;:\n") + 1
        ahead = _CLAUSE_END.search(low, start)
        done = ahead.start() if ahead else len(low)
        marked = {}
        for at in starts[i:]:
            if at >= done:
                break
            marked[at - begin] = best[at][1:]
        total += clause_weight(low[begin:done], marked)
    return total


def _least_phrase(words: Column, seed: int) -> Column:
    """Least hash of any five words in a row, which near copies mostly have in common."""
    return F.transform(F.array(words), lambda all_: F.array_min(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(all_) - 4, F.lit(1))),
        lambda i: F.xxhash64(F.lit(seed), F.slice(all_, i, 5)))))[0]


def learn(labelled: DataFrame, check: DataFrame | None = None) -> Model:
    """Learn insults from ``labelled`` and the curve from ``check`` (both ``text``, ``toxic``).

    Both must be bounded samples. Copies, and nearly all near copies, count once:
    texts whose phrases have the same least hash, for either of two, are taken for one. Rows
    with null text or label are ignored; without toxic examples the built-in insults
    and curve stand.
    """
    words = F.split(F.lower("text"), r"[^\p{L}]+")
    texts = labelled.where("text is not null and toxic is not null").select("toxic", F.array_distinct(words).alias("words"), *(
        _least_phrase(words, seed).alias(f"family{seed}") for seed in (1, 2)))
    texts = texts.dropDuplicates(["family1"]).dropDuplicates(["family2"])
    found = texts.select(F.explode("words").alias("word"), "toxic").groupBy("word").agg(
        F.sum("toxic").alias("bad"), F.count("*").alias("n"))
    starts = F.transform(F.sequence(F.least(F.lit(4), F.length("word")), F.least(F.lit(12), F.length("word"))),
                         lambda n: F.substring(F.col("word"), 1, n))
    counts = found.where(F.length("word") > 2).select(F.explode(starts).alias("start"), "bad", "n").groupBy(
        "start").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    rate = texts.agg(F.sum(F.size("words") * F.col("toxic")) / F.sum(F.size("words"))).first()[0]
    insults = dict.fromkeys(INSULTS, _SEED_WEIGHT)
    if not rate or rate >= 1:
        return Model(insults)
    logit = lambda p: F.log(p / (1 - p))
    smooth = (F.col("bad") + 5 * F.lit(rate)) / (F.col("n") + 5)
    weighed = counts.where("bad >= 5").select("start", (logit(smooth) - logit(F.lit(rate))).alias("weight"))
    insults.update((r.start, r.weight) for r in weighed.where("weight > 2").toLocalIterator())
    model = Model(insults)
    if check is not None:
        rows = weigh(check.where("toxic is not null").select("text", "toxic"), model, "toxic long").select(
            "evidence", "toxic").toPandas()
        _fit_curve(model, rows["evidence"].to_numpy(), rows["toxic"].to_numpy())
    return model


def _fit_curve(model: Model, found: np.ndarray, toxic: np.ndarray) -> None:
    """Logistic regression on the logarithm of the evidence, by Newton's method."""
    if not 0 < toxic.sum() < len(toxic):
        return
    x = np.column_stack([np.log1p(found), np.ones(len(found))])
    at = np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        at += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (toxic - p) - 0.1 * at)
    if at[0] > 0:
        model.slope, model.offset = map(float, at)


def weigh(texts: DataFrame, model: Model, kept: str) -> DataFrame:
    """Add ``evidence`` to rows that have ``text`` and the columns of the schema ``kept``."""
    insults = texts.sparkSession.sparkContext.broadcast(model.insults)
    names = [part.split()[0] for part in kept.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        built = lexicon(insults.value)
        for batch in batches:
            yield batch[names].assign(evidence=[evidence(text, built) for text in batch["text"]])

    return texts.select("text", *names).mapInPandas(run, f"{kept}, evidence double")


def held_out(doc_id: Column) -> Column:
    """The quarter of documents whose labels are never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def fit(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Model:
    """Fit on a bounded sample of labelled documents outside the held-out quarter."""
    known = labels.where("toxic is not null and doc_id is not null").select(
        F.col("doc_id").alias("id"), F.col("toxic").cast("long").alias("toxic")).where(~held_out(F.col("id")))
    share = min(1.0, max_labelled / max(1, known.count()))
    some = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000)).dropDuplicates(["id"])
    rows = documents.select("doc_id", "text").join(some, F.col("doc_id") == F.col("id")).select("id", "text", "toxic")
    part = F.crc32(F.col("id").cast("string").cast("binary")) % 4
    return learn(rows.where(part != 3), rows.where(part == 3))


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``evidence`` and ``score`` (0 to 1) of every text.

    Null and empty texts hold no evidence and get the lowest score; other columns are
    ignored; repeated rows are scored alike.
    """
    found = weigh(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), model, "doc_id long")
    value = 1 / (1 + F.exp(-(F.lit(model.slope) * F.log1p("evidence") + F.lit(model.offset))))
    return found.withColumn("score", value)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; labels of the held-out quarter are never learned from."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    scored = score(documents, fit(documents, spark.read.parquet(f"{folder}/labels.parquet")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "evidence")
