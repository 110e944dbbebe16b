"""Near-duplicate documents by a chosen-path similarity join over minwise tokens.

A document's set holds its distinct runs of ``WIDTH`` words; two documents are
linked when their sets have a Jaccard similarity of ``SIMILARITY`` or more.

Documents with equal sets are folded first. Each of ``TREES`` trees then
branches the documents by minwise tokens: a node picks one or two of the
``TOKENS`` hash functions, and each document goes to the child named by its
minimum under them. Similar documents share a child more often than not, others
soon part. After ``LEVELS`` levels all documents of a node are compared with one
of them, the hub, and a node whose documents are all connected is finished. In
the others, the documents outside the largest group are compared with all. If
they are many, the node branches again first, at most ``STEPS`` times.

These comparisons use the share of equal minima. Documents that have enough of
them in common across groups form a family, and within each family the full
sets are compared, once for all trees. Only links that connect two groups are returned, so
a large group of near copies gives fewer links than it has documents.

The trees use the same minima, so a pair of exactly ``SIMILARITY`` is missed
about three times in 100,000, and four times in 1,000 where nodes branch to the end.

Null texts and texts without words have empty sets and no links. Texts of fewer
words than ``WIDTH`` count as one run.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.common import join_with_hot_keys, stored, text_or_empty
from salescope.llm.components import components
from salescope.llm.word_hashes import hash_words, runs

WIDTH = 5
SIMILARITY = 0.75
TREES = 12
TOKENS = 64
# Levels that a tree grows before its nodes are compared, and how often it grows.
LEVELS = 3
STEPS = 3
# Nodes are compared in blocks of about so many documents, or bytes of their full sets.
SMALL = 512
LARGE = 1 << 23
# Documents outside a node's largest group from which comparing them with all costs more than branching again.
MANY = 2048
# Equal minima without which a pair is not looked at: 4.6 standard deviations below what SIMILARITY gives.
ALIKE = 32

FEATURES = "struct<n_shingles: long, set_key: binary, minima: array<int>>"
PAIRS = "array<struct<a: long, b: long>>"
MULTIPLIERS = np.random.default_rng(5).integers(1, 1 << 63, TOKENS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(data: bytes) -> np.ndarray:
    """The sorted distinct runs of words of a text in UTF-8, as hashes. A-Z count as a-z."""
    words, _ = hash_words(data)
    if 0 < len(words) < WIDTH:
        return runs(words, len(words)) + np.uint64(len(words))
    return np.unique(runs(words, WIDTH))


def minima(found: np.ndarray) -> np.ndarray:
    """The least value of ``found`` under each of the hash functions, cut to 32 bits."""
    least = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(found), 4096):
        np.minimum(least, (found[start : start + 4096, None] * MULTIPLIERS).min(0), out=least)
    return (least >> np.uint64(16)).astype(np.uint32).view(np.int32)


def _features(docs: DataFrame) -> DataFrame:
    @F.arrow_udf(FEATURES)
    def features(texts: pa.Array) -> pa.Array:
        sizes, keys, least = [], [], []
        for data in texts:
            found = shingles(data.as_py())
            sizes.append(len(found))
            keys.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            least.append(minima(found) if len(found) else None)
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(least, pa.list_(pa.int32()))],
                                          ["n_shingles", "set_key", "minima"])

    return docs.select("doc_id", features.asNondeterministic()(text_or_empty("text").cast("binary")).alias("f")).select("doc_id", "f.*")


def _full_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """doc_id and set of the documents named in ``ids`` (doc_id)."""
    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        return pa.array([shingles(data.as_py()).tobytes() for data in texts], pa.binary())

    named = docs.join(ids.select("doc_id").distinct(), "doc_id", "left_semi")
    return stored(named.select("doc_id", pack(text_or_empty("text").cast("binary")).alias("set")), "near_duplicates/sets")


def _confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The links among ``pairs`` (a, b), by the full sets."""
    @F.arrow_udf("boolean")
    def linked(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(left, right, strict=True):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(both >= SIMILARITY * (len(x) + len(y) - both))
        return pa.array(out, pa.bool_())

    pairs = stored(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "near_duplicates/pairs")
    sets = _full_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("set").alias("set_a")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("set").alias("set_b")), "b")
    return stored(both.where(linked("set_a", "set_b")).select("a", "b"), "near_duplicates/links")


def _grouped(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``rows`` (doc_id and others) with component, the group that ``links`` connect the document to."""
    return rows.join(components(links).toDF("doc_id", "component"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))


def _branch(rows: DataFrame) -> DataFrame:
    """The nodes (node, doc_id) that ``rows`` (node, doc_id, minima) reach after ``LEVELS`` levels of one or two children each."""
    def picked(n: int) -> Column:
        token = F.pmod(F.xxhash64("node", F.lit(n)), F.lit(TOKENS)).cast("int")
        return F.xxhash64("node", F.lit(n), F.get("minima", token))

    second = F.when(F.pmod(F.xxhash64("node"), F.lit(2)) == 0, picked(2))
    for _ in range(LEVELS):
        rows = rows.select("doc_id", "minima", F.explode(F.array_compact(F.array(picked(1), second))).alias("node"))
    return rows.select("node", "doc_id")


def _alike(x: str, y: str) -> Column:
    return F.aggregate(F.zip_with(x, y, lambda a, b: (a == b).cast("int")), F.lit(0), lambda n, same: n + same) >= ALIKE


def _open_nodes(rows: DataFrame) -> DataFrame:
    """The nodes among ``rows`` (node, doc_id, component, share) whose documents are not all connected.

    Returns node, size, outside (documents outside the largest group), main (that
    group), and for how many blocks all its documents and those outside are enough.
    """
    parts = rows.groupBy("node", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("share").alias("share"))
    largest = F.max(F.struct("n", "component", "share"))
    return parts.groupBy("node").agg(
        F.sum("n").alias("size"), (F.sum("n") - largest["n"]).alias("outside"), largest["component"].alias("main"),
        F.ceil(F.sum("share")).cast("int").alias("all_blocks"), F.ceil(F.sum("share") - largest["share"] + 1e-9).cast("int").alias("outside_blocks")).where("outside > 0")


def _blocks(rows: DataFrame, value: str) -> DataFrame:
    """Blocks (members) in which each document outside its node's largest group meets all others of the node.

    ``rows`` has doc_id, component, ``value`` and the columns of ``_open_nodes``.
    All documents are dealt to some blocks, those outside to others as well, and each two blocks meet.
    """
    def dealt(blocks: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.col(blocks)).cast("int")

    def each(blocks: str) -> Column:
        return F.sequence(F.lit(0), F.col(blocks) - 1)

    as_member = F.transform(each("outside_blocks"), lambda other: F.struct(dealt("all_blocks").alias("all"), other.alias("outside")))
    as_outside = F.transform(each("all_blocks"), lambda other: F.struct(other.alias("all"), dealt("outside_blocks").alias("outside")))
    met = F.when(F.col("component") == F.col("main"), as_member).otherwise(F.array_union(as_member, as_outside))
    # By one key, so that the blocks of a node that is together already are dealt to all tasks.
    return rows.select("node", F.explode(met).alias("met"), F.struct("doc_id", "component", F.col(value).alias("value")).alias("member")).select(
        F.struct("node", "met").alias("block"), "member").groupBy("block").agg(F.collect_list("member").alias("members"))


def _compared(blocks: DataFrame, compare: Callable[[np.ndarray, np.ndarray, pa.Array], list[tuple[int, int]]]) -> DataFrame:
    """The pairs (a, b) that ``compare`` gives for ids, groups and values of each of ``blocks`` (members)."""
    @F.arrow_udf(PAIRS)
    def pairs(blocks: pa.Array) -> pa.Array:
        out = []
        for members in blocks:
            ids, groups, values = members.values.flatten()
            ids = ids.to_numpy()
            out.append([{"a": ids[i], "b": ids[j]} for i, j in compare(ids, groups.to_numpy(), values)])
        return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return blocks.select(F.explode(pairs("members")).alias("pair")).select("pair.*")


def relatives(ids: np.ndarray, groups: np.ndarray, values: pa.Array) -> list[tuple[int, int]]:
    """Pairs that connect all documents with many equal minima in other groups: each with the smallest id that it is connected to.

    Other nodes with these documents mostly give the same pairs, so that they add up to few.
    """
    least = values.flatten().to_numpy().reshape(-1, TOKENS)
    alike = ((least[:, None] == least).sum(2) >= ALIKE) & (groups[:, None] != groups)
    order = np.argsort(ids)
    family = np.empty(len(ids), np.int64)  # the place in ``order`` of the first member
    family[order] = np.arange(len(ids))
    for i in order:
        own = np.append(family[alike[i]], family[i])
        family[np.isin(family, own)] = own.min()
    return [(i, order[first]) for i, first in enumerate(family) if order[first] != i]


def connecting_links(ids: np.ndarray, groups: np.ndarray, values: pa.Array) -> list[tuple[int, int]]:
    """Links on the full sets that connect all groups which any link connects, each joining two groups."""
    sizes = pc.binary_length(values).to_numpy().astype(np.int64) // 8
    _, shingle = np.unique(np.frombuffer(b"".join(values.to_pylist()), np.uint64), return_inverse=True)
    starts, groups, out = np.cumsum(sizes) - sizes, groups.copy(), []
    names, members = np.unique(groups, return_counts=True)
    has = np.zeros(len(shingle), bool)
    # One end of each link between groups is outside the largest.
    for i in np.nonzero(groups != names[members.argmax()])[0]:
        own = shingle[starts[i] : starts[i] + sizes[i]]
        has[own] = True
        both = np.add.reduceat(has[shingle], starts, dtype=np.int64)
        has[own] = False
        for j in np.nonzero(both >= SIMILARITY * (sizes[i] + sizes - both))[0]:
            if groups[i] != groups[j]:
                out.append((i, j))
                groups[groups == groups[j]] = groups[i]
    return out


def _links(sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Links that connect all near duplicates among ``sets`` (doc_id, minima)."""
    none = docs.sparkSession.createDataFrame([], "a long, b long")
    links, related = none, none
    roots = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(TREES).cast("long")))
    rows = stored(_branch(sets.select("doc_id", "minima", roots.alias("node"))), "near_duplicates/rows")
    for step in range(1, STEPS + 1):
        nodes = rows.groupBy("node").agg(F.count(F.lit(1)).alias("size"), F.min("doc_id").alias("hub")).where("size > 1")
        nodes = stored(nodes.join(sets.select(F.col("doc_id").alias("hub"), F.col("minima").alias("hub_minima")), "hub"), "near_duplicates/nodes")
        members = stored(rows.join(nodes, "node").join(sets, "doc_id").select(
            "node", "doc_id", "hub", _alike("minima", "hub_minima").alias("alike")), "near_duplicates/members")

        # First one hub for each document, the smallest, which connects most of them.
        to_hub = members.where("alike and doc_id != hub").groupBy("doc_id").agg(F.min("hub").alias("hub")).toDF("a", "b")
        links = stored(links.unionByName(_confirmed(to_hub, docs)), "near_duplicates/all_links")
        grouped = stored(_grouped(members.select("node", "doc_id"), links).withColumn("share", F.lit(1 / SMALL)), "near_duplicates/grouped")

        # Then the nodes that are not connected yet.
        open_ = stored(_open_nodes(grouped), "near_duplicates/open")
        apart = stored(grouped.join(open_, "node").join(sets, "doc_id"), "near_duplicates/apart")
        grows = (F.col("outside") > MANY) & F.lit(step < STEPS)
        related = stored(related.unionByName(_compared(_blocks(apart.where(~grows), "minima"), relatives)), "near_duplicates/related")
        if apart.where(grows).isEmpty():
            break
        rows = stored(_branch(apart.where(grows)), "near_duplicates/rows")

    # The trees show the same relatives many times; their full sets are compared once.
    families = _grouped(components(related).toDF("doc_id", "node"), links)
    families = stored(families.join(_full_sets(docs, families), "doc_id").withColumn("share", 1 / SMALL + F.octet_length("set") / LARGE), "near_duplicates/families")
    members = families.join(_open_nodes(families), "node")
    return stored(links.unionByName(_compared(_blocks(members, "set"), connecting_links)), "near_duplicates/all_links")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of near duplicates of each row of ``docs`` (doc_id, text).

    Returns doc_id, n_shingles (the size of its set), component_id (the
    smallest doc_id that links lead to, its own included) and kept (whether
    that is its own).
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    features = stored(_features(docs), "near_duplicates/features")
    full = features.where("n_shingles > 0")
    classes = full.groupBy("set_key").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    classes = stored(classes, "near_duplicates/classes")
    sets = stored(full.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select("doc_id", "minima"), "near_duplicates/first")
    groups = components(_links(sets, docs))
    named = classes.join(groups.withColumnRenamed("id", "first"), "first", "left").select(
        "set_key", "copies", F.coalesce("component", "first").alias("component_id"))
    with_words = join_with_hot_keys(full.drop("minima"), named, "set_key", "copies", full.count()).select("doc_id", "n_shingles", "component_id")
    without = features.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return with_words.unionByName(without).withColumn("kept", F.col("doc_id") == F.col("component_id"))
