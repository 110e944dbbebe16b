"""Scores of texts under a hashed maximum-entropy language model.

Each token's probability is that of its class, given what precedes it, times
that of the word within its class. Classes are the most frequent words, one
each, and clusters of word endings that keep the same company: k-means over how
often each ending is followed by which. The class factor is a softmax over
hashed features: the classes of the last two words, the last word, the last two
words together, and the one before the last (a skip). Its weights are trained in
``ROUNDS`` rounds. In each, every task makes gradient steps over its part of the
training texts, and the results are averaged for each feature by how often
tasks met it. The word factor, and the unigram score given beside the model's,
come from exact counts over all training texts.

The counts grow with the corpus. The most frequent words, up to ``TABLE``, are looked up
within tasks; all others are joined with the counts by word.

Tokens are words without white space, A-Z as a-z, and one end for each text.
Null texts count as empty: they have the end alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.common import stored, text_or_empty
from salescope.llm.word_hashes import FACTOR, hash_words, mixed

FREQUENT = 32
CLUSTERS = 32
CLASSES = FREQUENT + CLUSTERS
# Endings (the last bytes of a word, hashed) and kinds of endings that follow; their counts take 2 MB.
ENDINGS = 1 << 11
ENDING_BYTES = 4
FOLLOWING = 1 << 7
# Rows of the weight matrix: those of two classes, then hashed words. With float32 it takes 4 MB.
FEATURES = 1 << 14
ROUNDS = 2
RATE = 0.15
# Tokens in a gradient step or scored at once.
STEP = 8192
# Tasks add up their weights in so many groups.
GROUPS = 64
# Words looked up within tasks: 4 MB.
TABLE = 1 << 18
END = np.uint64(0)
UNSEEN = 0.5
# Weights stay within this of zero.
BOUND = 25.0
ONES = np.ones(CLASSES, np.float32)

SCORES = ("struct<n_tokens: long, class_score: double, n_known: long, base: double, word: double, "
          "rare: array<struct<token: long, n: long>>>")


def tokens_of(data: bytes) -> np.ndarray:
    """The hash of each word of a text in UTF-8, with its ending in the lowest bits, and the end."""
    words, endings = hash_words(data, ENDING_BYTES)
    return np.append(words & ~np.uint64(ENDINGS - 1) | endings % np.uint64(ENDINGS), END)


class Vocabulary(NamedTuple):
    """What tasks know of the training counts."""

    cluster: np.ndarray  # the class of each ending
    frequent: np.ndarray  # the words with classes of their own, sorted
    table: np.ndarray  # the most frequent words, sorted
    counts: np.ndarray  # their counts
    class_tokens: np.ndarray
    class_words: np.ndarray
    tokens: int
    words: int

    def classes(self, tokens: np.ndarray) -> np.ndarray:
        place = np.searchsorted(self.frequent, tokens).clip(max=max(len(self.frequent) - 1, 0))
        own = self.frequent[place] == tokens if len(self.frequent) else np.zeros(len(tokens), bool)
        return np.where(own, place, self.cluster[(tokens % np.uint64(ENDINGS)).astype(np.int64)])


def _features(tokens: np.ndarray, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The weight rows that apply to each token; texts begin after two ends."""
    def before(values: np.ndarray, start: int | np.uint64) -> np.ndarray:
        out = np.roll(values, 1)
        out[first] = start
        return out

    last, class_last = before(tokens, END), before(classes, FREQUENT)
    hashed = np.uint64(FEATURES - CLASSES**2)
    skipped = before(last, END)
    words = np.stack([mixed(last), mixed(last * FACTOR + skipped), mixed(skipped + np.uint64(1))]) % hashed
    return np.vstack([class_last * CLASSES + before(class_last, FREQUENT), CLASSES**2 + words.astype(np.int64)]).astype(np.uint16)


def _exponents(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The exponent of each class for each token; ``BOUND`` keeps their exponentials finite."""
    out = weights.take(rows[0], 0)
    for row in rows[1:]:
        out += weights.take(row, 0)
    return out


def class_scores(weights: np.ndarray, rows: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The log probability of each token's class."""
    exponents = _exponents(weights, rows)
    return exponents[np.arange(len(classes)), classes] - np.log(np.exp(exponents) @ ONES)


def _joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all ``texts`` in a row, and where each text begins."""
    each = [tokens_of(data.as_py()) for data in texts]
    starts = np.cumsum([0, *map(len, each)])[:-1]
    return np.concatenate([*each, np.zeros(0, np.uint64)]), starts


def _count(texts: DataFrame) -> DataFrame:
    """How often each token occurs in ``texts`` (text), and each ending before each kind of ending: pair, key, n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = _joined(batch["text"])[0]
            endings = tokens % np.uint64(ENDINGS)
            for pair, keys in ((False, tokens), (True, endings[:-1] * np.uint64(FOLLOWING) + endings[1:] % np.uint64(FOLLOWING))):
                found, n = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), pair)), pa.array(found.view(np.int64)), pa.array(n)], ["pair", "key", "n"])

    return texts.mapInArrow(count, "pair boolean, key long, n long").groupBy("pair", "key").agg(F.sum("n").alias("n"))


def cluster_endings(followed: np.ndarray, rounds: int = 20) -> np.ndarray:
    """The cluster of each row of counts, by k-means over the roots of their shares, weighted by how often they occur."""
    weight = followed.sum(1)
    points = np.sqrt(followed / np.maximum(weight, 1)[:, None])
    centres = points[weight.argmax()][None]
    while len(centres) < CLUSTERS:  # each new centre is the ending that the others fit worst
        far = weight * (2 - 2 * (points @ centres.T).max(1)).clip(0)
        centres = np.vstack([centres, points[far.argmax()]])
    for _ in range(rounds):
        nearest = (points @ centres.T - (centres**2).sum(1) / 2).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points * weight[:, None])
        total = np.bincount(nearest, weight, CLUSTERS)[:, None]
        centres = np.where(total > 0, sums / np.maximum(total, 1), centres)
    return nearest


def _vocabulary(counted: DataFrame) -> Vocabulary:
    followed = np.zeros(ENDINGS * FOLLOWING)
    pairs = counted.where("pair").select("key", "n").toPandas()  # at most ENDINGS * FOLLOWING rows
    followed[pairs["key"].to_numpy(np.int64)] = pairs["n"]
    cluster = FREQUENT + cluster_endings(followed.reshape(ENDINGS, FOLLOWING))

    counts = counted.where("not pair")
    # The least count that at most TABLE words reach, from how many words have each count, to the eighth of a power of two.
    size = F.floor(F.log2("n") * 8)
    held, least = 0, 0
    for row in counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():  # at most 512 rows
        held += row["count"]
        least = least if held <= TABLE else max(least, row["size"] + 1)
    top = counts.where(size >= least).toPandas().sort_values(["n", "key"], ascending=[False, True])
    tokens, n = top["key"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    order = np.argsort(tokens)
    known = Vocabulary(cluster, np.sort(tokens[:FREQUENT]), tokens[order], n[order], np.zeros(CLASSES), np.zeros(CLASSES), 0, 0)
    own = known.classes(tokens[:FREQUENT])
    known.class_tokens[own], known.class_words[own] = n[:FREQUENT], 1
    rest = counts.where(~F.col("key").isin(known.frequent.view(np.int64).tolist())).groupBy(F.col("key").bitwiseAND(ENDINGS - 1).alias("ending"))
    for row in rest.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():  # at most ENDINGS rows
        known.class_tokens[cluster[row.ending]] += row.n
        known.class_words[cluster[row.ending]] += row.words
    return known._replace(tokens=int(known.class_tokens.sum()), words=int(known.class_words.sum()))


def _train(texts: DataFrame, known: Vocabulary, weights: np.ndarray) -> np.ndarray:
    """``weights`` after gradient steps over ``texts`` in all tasks."""
    part = 512  # features whose weights travel in one row

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = weights.copy()
        squares, met = np.full(FEATURES, 1e-3, np.float32), np.zeros(FEATURES, np.float32)
        for batch in batches:
            tokens, starts = _joined(batch["text"])
            classes = known.classes(tokens)
            rows = _features(tokens, classes, starts)
            for at in range(0, len(tokens), STEP):
                row, right = rows[:, at : at + STEP], classes[at : at + STEP]
                slope = np.exp(_exponents(own, row))
                slope /= (slope @ ONES)[:, None]
                slope[np.arange(len(right)), right] -= 1
                for feature in row:
                    order = np.argsort(feature, kind="stable")
                    begin = np.flatnonzero(np.diff(feature[order], prepend=FEATURES))
                    which, n = feature[order[begin]], np.diff(begin, append=len(order))
                    total = np.add.reduceat(slope.take(order, 0).view(np.complex64), begin).view(np.float32)  # numpy adds pairs faster
                    squares[which] += np.einsum("ij,ij->i", total, total) / (n * CLASSES)
                    step = total * (RATE / np.sqrt(n * squares[which], dtype=np.float32))[:, None]
                    own[which] = (own[which] - step).clip(-BOUND, BOUND)
                    met[which] += n
        some = TaskContext.get().partitionId() % GROUPS
        for start in range(0, FEATURES if met.any() else 0, part):
            n = met[start : start + part, None]
            yield pa.RecordBatch.from_pydict({"part": [start], "some": [some], "sums": [(own[start : start + part] * n).tobytes()], "met": [n.tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], list[np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                values = [np.frombuffer(row["sums"], np.float32).astype(np.float64), np.frombuffer(row["met"], np.float32).astype(np.float64)]
                key = row["part"], row["some"]
                sums[key] = [a + b for a, b in zip(sums.get(key, (0.0, 0.0)), values, strict=True)]
        for (start, some), (total, met) in sums.items():
            yield pa.RecordBatch.from_pydict({"part": [start], "some": [some], "sums": [total.astype(np.float32).tobytes()], "met": [met.astype(np.float32).tobytes()]})

    kind = "part long, some long, sums binary, met binary"
    out = weights.copy()
    # The results of some tasks are added first, then those sums.
    added = texts.mapInArrow(steps, kind).repartition("part", "some").mapInArrow(add, kind).withColumn("some", F.lit(0).cast("long"))
    for row in added.repartition(FEATURES // part, "part").mapInArrow(add, kind).collect():  # one weight matrix
        met = np.frombuffer(row.met, np.float32)
        mean = np.frombuffer(row.sums, np.float32).reshape(part, CLASSES) / np.maximum(met, 1)[:, None]
        out[row.part : row.part + part] = np.where(met[:, None] > 0, mean, out[row.part : row.part + part])
    return out


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of ``docs`` (doc_id, text, held_out), learnt from the rows that are not held out.

    Returns doc_id, held_out, n_tokens, n_known (tokens that occur in training),
    train_tokens, base_score (by the unigram counts) and score (by the model).
    """
    texts = docs.where("doc_id is not null").select("doc_id", "held_out", text_or_empty("text").cast("binary").alias("text"))
    training = texts.where(~F.col("held_out"))
    counts = stored(_count(training.select("text")), "maxent_model/counts")
    known = _vocabulary(counts)
    weights = np.zeros((FEATURES, CLASSES), np.float32)
    weights[: CLASSES**2] = np.log((known.class_tokens + UNSEEN) / (known.tokens + UNSEEN * CLASSES))
    for turn in range(ROUNDS):
        weights = _train(training.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == turn).select("text"), known, weights)

    base_all = known.tokens + UNSEEN * (known.words + 1)
    class_all = known.class_tokens + UNSEEN * (known.class_words + 1)

    @F.arrow_udf(SCORES)
    def score(texts: pa.Array) -> pa.Array:
        tokens, starts = _joined(texts)
        classes = known.classes(tokens)
        rows = _features(tokens, classes, starts)
        of_class = np.concatenate([class_scores(weights, rows[:, at : at + STEP], classes[at : at + STEP])
                                   for at in range(0, len(tokens), STEP)]).astype(np.float64)
        place = np.searchsorted(known.table, tokens).clip(max=max(len(known.table) - 1, 0))
        found = known.table[place] == tokens if len(known.table) else np.zeros(len(tokens), bool)
        seen = np.where(found, known.counts[place] if len(known.table) else 0, 0) + UNSEEN
        sums = [np.add.reduceat(x, starts).tolist() for x in (
            np.ones(len(tokens), np.int64), of_class / np.log(10), found.astype(np.int64),
            np.where(found, np.log10(seen / base_all), 0), np.where(found, np.log10(seen / class_all[classes]), 0))]
        rare = [[] if f.all() else [{"token": t, "n": n} for t, n in zip(*(x.tolist() for x in np.unique(t[~f].view(np.int64), return_counts=True)), strict=True)]
                for t, f in zip(np.split(tokens, starts[1:]), np.split(found, starts[1:]), strict=True)]
        return pa.StructArray.from_arrays([
            *(pa.array(x) for x in sums), pa.array(rare, pa.list_(pa.struct([("token", pa.int64()), ("n", pa.int64())])))],
            ["n_tokens", "class_score", "n_known", "base", "word", "rare"])

    scored = stored(texts.select("doc_id", "held_out", score.asNondeterministic()("text").alias("s")).select("doc_id", "held_out", "s.*"), "maxent_model/scored")
    of_class = F.get(F.lit(class_all[known.cluster].tolist()), F.col("token").bitwiseAND(ENDINGS - 1).cast("int"))
    seen = F.coalesce(F.col("seen"), F.lit(0)) + UNSEEN
    rare = scored.select("doc_id", F.explode("rare").alias("r")).select("doc_id", "r.*").join(
        counts.where("not pair").select(F.col("key").alias("token"), F.col("n").alias("seen")), "token", "left").groupBy("doc_id").agg(
        F.sum(F.when(F.col("seen").isNotNull(), F.col("n")).otherwise(0)).alias("more_known"),
        F.sum(F.col("n") * F.log10(seen / base_all)).alias("more_base"), F.sum(F.col("n") * F.log10(seen / of_class)).alias("more_word"))
    zero = F.lit(0)
    return scored.drop("rare").join(rare, "doc_id", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", zero)).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("more_base", zero)).alias("base_score"),
        (F.col("class_score") + F.col("word") + F.coalesce("more_word", zero)).alias("score"))
