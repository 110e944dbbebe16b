"""Toxic passages as maximum-scoring segments of word log-odds.

Learning: for each word, the log-odds of occurring in toxic against clean
labelled documents, under a Dirichlet prior that holds the word's share of all
of them. Words whose log-odds stand clearly above zero form the lexicon.

Scanning: a lexicon word scores its log-odds, any other word a small loss. One
linear pass finds every maximal-scoring segment. By the extreme-value law of
such segments, the best of n clean words exceeds s with probability
1 - exp(-n exp(-decay s)). A document's score is one minus the product of
these probabilities over its segments: how sure it is that they did not arise
by chance. Documents without lexicon words, empty and null texts included,
score 0.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.common import text_or_empty

WORDS = r"\p{L}+"
# Labelled documents to learn from at most, and words in the lexicon at most.
SAMPLE = 20_000
LEXICON = 20_000
# Documents that score so high count as toxic.
TOXIC = 0.7
# The prior weighs as much as this share of the sample.
PRIOR = 0.1
# Standard errors that a word's log-odds must stand above zero.
CLEAR = 2.5
# What a word outside the lexicon costs.
LOSS = 0.05
# Segments that clean text of this length shows more rarely are reported.
SIGNIFICANT = 0.05

RESULT = "struct<score: double, passages: array<struct<start: int, end: int, score: double>>>"


class ToxicityModel(NamedTuple):
    weights: dict[str, float]
    loss: float
    decay: float


def labelled_texts(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """text and toxic of up to ``sample`` labelled documents, drawn by a hash of doc_id; equal texts count once."""
    drawn = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(sample)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").groupBy(
        F.xxhash64("text").alias("key")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"))


def learn(labelled: DataFrame) -> ToxicityModel:
    """Fit the word weights on ``labelled`` (text, toxic 0 or 1); without toxic or clean rows nothing is toxic."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(text_or_empty("text")), F.lit(WORDS), F.lit(0)))
    counts = labelled.select("toxic", F.explode(words).alias("word")).groupBy("word").agg(
        F.sum(F.col("toxic").cast("double")).alias("bad"), F.count(F.lit(1)).cast("double").alias("all"))
    totals = counts.agg(F.sum("bad"), F.sum("all")).first()
    bad_total, total = totals[0] or 0.0, totals[1] or 0.0
    if not 0 < bad_total < total:
        return ToxicityModel({}, LOSS, 1.0)

    prior = F.col("all") * PRIOR
    bad, good = F.col("bad") + prior, F.col("all") - F.col("bad") + prior
    bad_all, good_all = bad_total + PRIOR * total, total - bad_total + PRIOR * total
    odds = F.log(bad / (bad_all - bad)) - F.log(good / (good_all - good))
    found = counts.select("word", odds.alias("odds"), (good / good_all).alias("rate"), F.sqrt(1 / bad + 1 / good).alias("error")).where(
        F.col("odds") > CLEAR * F.col("error")).orderBy(F.desc(F.col("odds") / F.col("error")), "word").limit(LEXICON).collect()
    loss = LOSS + sum(r.rate * r.odds for r in found)  # so that clean text loses on average
    return ToxicityModel({r.word: r.odds for r in found}, loss, _decay([(r.rate, r.odds) for r in found], loss))


def _decay(scores: list[tuple[float, float]], loss: float) -> float:
    """The positive root x of E[exp(x score)] = 1 over clean text."""
    other = 1 - sum(rate for rate, _ in scores)
    low, high = 0.0, 20.0
    for _ in range(60):
        x = (low + high) / 2
        over = sum(rate * math.exp(x * odds) for rate, odds in scores) + other * math.exp(-x * loss) > 1
        low, high = (low, x) if over else (x, high)
    return max(low, 1e-6)


def segments(hits: list[tuple[int, float]], loss: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments as (first word, last word, score), from the scoring words' places and weights."""
    runs: list[tuple[int, int, float, float, int]] = []  # first, last, sum before, sum after, latest run that begins lower
    total, last = 0.0, -1
    for place, weight in hits:
        before = total - loss * (place - last - 1)
        total, last = before + weight, place
        first = place
        while True:
            j = len(runs) - 1
            while j >= 0 and runs[j][2] >= before:
                j = runs[j][4]
            if j < 0 or runs[j][3] >= total:
                runs.append((first, place, before, total, j))
                break
            first, before = runs[j][0], runs[j][2]
            del runs[j:]
    return [(first, end, after - before) for first, end, before, after, _ in runs]


def find_passages(text: str, model: ToxicityModel, words=regex.compile(WORDS)) -> tuple[float, list[dict]]:
    """The score of ``text`` and its significant passages, by character offsets."""
    lower = text.lower()
    found = words.findall(lower)
    if model.weights.keys().isdisjoint(found):
        return 0.0, []
    hits = [(i, model.weights[w]) for i, w in enumerate(found) if w in model.weights]
    spans = [m.span() for m in words.finditer(lower)]
    chance, passages = 1.0, []
    for first, last, score in segments(hits, model.loss):
        p = -math.expm1(-len(found) * math.exp(-model.decay * score))
        chance *= p
        if p <= SIGNIFICANT:
            passages.append({"start": spans[first][0], "end": spans[last][1], "score": score})
    return 1.0 - chance, passages


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The score (0 to 1) of ``text`` and its significant passages (start, end, score)."""
    @F.arrow_udf(RESULT)
    def scan(texts: pa.Array) -> pa.Array:
        found = (find_passages(text.as_py(), model) for text in texts)
        return pa.array([{"score": score, "passages": passages} for score, passages in found], pa.struct([
            ("score", pa.float64()), ("passages", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))]))

    return scan.asNondeterministic()(text_or_empty(text))  # so that Spark scans once, however often it is read


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score and passages of each row of ``docs`` (doc_id, text)."""
    scanned = docs.where("doc_id is not null").select("doc_id", toxicity(F.col("text"), model).alias("found"))
    return scanned.select("doc_id", "found.score", "found.passages")
