"""Benchmark items in training documents, also with other numbers, names or units.

Texts become templates: numbers, units after a number, and capitalised words
within a sentence (not words all in capitals) are replaced by typed placeholders, and neighbours of one
type by one placeholder. All windows of ``WIDTH`` template words of the
documents are joined by hash with those of the benchmark. A bitmap of fixed
size keeps all other windows from leaving their task; it can only let too many
pass. What stands for the placeholders must then be consistent: where an item
repeats a value, the document must repeat its own. A document is reported with
an item if it holds half of the item's windows, or ``ENOUGH`` of them.

Items without a window that has enough literal words, such as short questions,
are found by their exact words: the hash of all of them is joined in the same
way with those of the documents' runs of as many words. Case and punctuation
around words do not matter. Null and empty texts hold nothing.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.common import text_or_empty
from salescope.llm.word_hashes import FACTOR, WordHashes, mixed, runs

WIDTH = 8
# Words of a window that must not be placeholders.
LITERAL = 4
# Windows in a row that are a leak in an item of any length: together 13 words.
ENOUGH = 6
# Words of short texts that are handled at once.
TOGETHER = 1 << 14
# Bits of the bitmap: 2 MB.
BITMAP = 1 << 24
# A window that very many documents share is joined in so many parts.
PARTS = 32
UNITS = frozenset(("mm cm m km in ft yd mi g kg mg lb oz l ml s ms min h hr hrs kb mb gb tb w kw v usd eur gbp inch inches foot feet yards mile miles "
         "metres meters kilometres kilometers grams kilograms pounds ounces litres liters seconds minutes hours days weeks months years "
         "dollars cents euros percent degrees").split())
NUMBER = re.compile(r"[^\w]*\d[\d.,:/^-]*\w{0,3}[^\w]*")
EDGES = re.compile(r"^[\W_]+|[\W_]+$")

# Marks of a word in the low bits of its hash.
IS_NUMBER, IS_UNIT, IS_CAPITAL, ENDS = 1, 2, 4, 8
WINDOWS = "array<struct<window: long, place: int, values: array<string>, words: int>>"
# What words without letters and digits are hashed as.
NO_WORD = np.uint64(WordHashes().compute("") & ~15)


class TemplateWords(WordHashes):
    def compute(self, word: str) -> int:
        bare = word.strip(string.punctuation)
        is_number = False
        if not bare.isalpha():  # other words are letters between ASCII marks and need no patterns
            bare = EDGES.sub("", word)
            is_number = bool(NUMBER.fullmatch(word))
        lower = bare.lower()
        marks = IS_NUMBER * is_number | IS_UNIT * (lower in UNITS) | IS_CAPITAL * (bare[:1].isupper() and bare != bare.upper())
        if len(bare) < len(word) and word.rstrip("\"')]»”").endswith((".", "!", "?", ":")):
            marks |= ENDS
        return super().compute(lower) & ~15 | marks


def template(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The templates' hashes, which of them are placeholders, and the word at which each begins; ``texts`` are the first words of texts."""
    marks = words & np.uint64(15)
    is_number = marks & np.uint64(IS_NUMBER) > 0
    begins = np.ones(len(words), bool)
    begins[1:] = marks[:-1] & np.uint64(ENDS) > 0
    begins[texts] = True
    is_unit = marks & np.uint64(IS_UNIT) > 0
    is_unit[1:] &= is_number[:-1]
    is_unit[texts] = False
    is_name = (marks & np.uint64(IS_CAPITAL) > 0) & ~begins
    kind = np.select([is_number, is_unit, is_name], [1, 2, 3], 0)
    hashes = np.where(kind > 0, kind.astype(np.uint64), words & ~np.uint64(15))
    is_start = np.ones(len(words), bool)
    is_start[1:] = (kind[1:] == 0) | (kind[1:] != kind[:-1])
    is_start[texts] = True
    starts = np.flatnonzero(is_start)
    return mixed(hashes[starts]), kind[starts] > 0, starts


def exact_runs(words: np.ndarray, lengths: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each of ``lengths``, the hashes of all runs of so many ``words``; a run costs the same at any length."""
    words = words & ~np.uint64(15)
    words = words[words != NO_WORD]
    lengths = [n for n in lengths if n <= len(words)]
    if lengths:
        powers = np.cumprod(np.concatenate(([np.uint64(1)], np.full(len(words), FACTOR))))
        inverse = np.cumprod(np.concatenate(([np.uint64(1)], np.full(len(words), np.uint64(pow(int(FACTOR), -1, 1 << 64))))))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * powers[:-1])))
        for n in lengths:
            yield n, mixed(mixed((sums[n:] - sums[:-n]) * inverse[: len(sums) - n]) + np.uint64(n))


def _in_bitmap(windows: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    bit = windows % np.uint64(BITMAP)
    return bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 > 0


def find_windows(text: str, known: TemplateWords, bitmap: np.ndarray | None, lengths: Sequence[int] = ()) -> list[dict]:
    """The template windows of ``text`` whose bit is set in ``bitmap``, with the placeholders' values, and its runs of ``lengths`` words.

    Without a bitmap, all windows; or, if there are none, all words of ``text`` as one run. ``words`` is the length of a run, 0 for windows.
    """
    return next(find_in_all([text], known, bitmap, lengths))


def find_in_all(texts: Iterable[str], known: TemplateWords, bitmap: np.ndarray | None, lengths: Sequence[int] = ()) -> Iterator[list[dict]]:
    """What ``find_windows`` finds in each of ``texts``; about ``TOGETHER`` words are handled at once, since most texts are short."""
    found, ends = [], [0]
    for text in texts:
        found += text.split()
        ends.append(len(found))
        if len(found) >= TOGETHER or len(ends) > TOGETHER:
            yield from _find(found, ends, known, bitmap, lengths)
            found, ends = [], [0]
    yield from _find(found, ends, known, bitmap, lengths)


def _find(found: list[str], ends: list[int], known: TemplateWords, bitmap: np.ndarray | None, lengths: Sequence[int]) -> Iterator[list[dict]]:
    """The windows and runs of each text; ``found`` are the words of all, and text i those from ``ends[i]`` to ``ends[i + 1]``."""
    words = known.array(found)
    firsts = np.array(ends[:-1], np.int64)
    hashes, is_slot, starts = template(words, firsts[firsts < len(found)])
    windows = runs(hashes, WIDTH)
    out: list[list[dict]] = [[] for _ in firsts]
    if len(windows):
        slots = np.concatenate(([0], np.cumsum(is_slot)))
        text_of = np.searchsorted(firsts, starts, "right") - 1
        fits = (slots[WIDTH:] - slots[:-WIDTH] <= WIDTH - LITERAL) & (text_of[: len(windows)] == text_of[WIDTH - 1 :])
        if bitmap is not None:
            fits &= _in_bitmap(windows, bitmap)
        places = np.arange(len(starts)) - np.searchsorted(starts, firsts)[text_of]
        stops = np.append(starts[1:], len(found))
        for i in np.flatnonzero(fits):
            out[text_of[i]].append({"window": int(windows[i].view(np.int64)), "place": int(places[i]), "words": 0,
                                    "values": [EDGES.sub("", " ".join(found[starts[j] : stops[j]])) for j in range(i, i + WIDTH) if is_slot[j]]})
    for held_by_text, first, end in zip(out, ends, ends[1:]):
        if bitmap is None:
            whole = int(np.count_nonzero(words[first:end] & ~np.uint64(15) != NO_WORD))
            lengths = [whole] if whole and not held_by_text else []
        for n, held in exact_runs(words[first:end], lengths) if lengths else ():
            at = np.arange(len(held)) if bitmap is None else np.flatnonzero(_in_bitmap(held, bitmap))
            at = at[np.unique(held[at], return_index=True)[1]]  # a run that a text repeats counts once
            held_by_text += [{"window": int(held[i].view(np.int64)), "place": int(i), "words": n, "values": []} for i in at]
        yield held_by_text


def _windows(rows: DataFrame, key: str, bitmap: np.ndarray | None, lengths: Sequence[int] = ()) -> DataFrame:
    known = TemplateWords()

    @F.arrow_udf(WINDOWS)
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("window", pa.int64()), ("place", pa.int32()), ("values", pa.list_(pa.string())), ("words", pa.int32())]))
        return pa.array(list(find_in_all((text.as_py() for text in texts), known, bitmap, lengths)), kind)

    return rows.where(F.col(key).isNotNull()).select(key, F.explode(find(text_or_empty("text"))).alias("w")).select(key, "w.*")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents of ``docs`` (doc_id, text) that hold items of ``benchmark`` (item_id, text).

    Returns doc_id, item_id, windows (of the item, found in the document; 1 for items found by their exact words),
    coverage (their share of the item) and changed (some values differ).
    """
    items = _windows(benchmark, "item_id", None)
    bits = [r[0] for r in items.select(F.pmod(F.col("window"), F.lit(BITMAP))).distinct().collect()]  # at most BITMAP
    bitmap = np.zeros(BITMAP // 8, np.uint8)
    np.bitwise_or.at(bitmap, np.array(bits, np.int64) >> 3, np.uint8(1) << (np.array(bits, np.int64) & 7).astype(np.uint8))

    lengths = [r[0] for r in items.where("words > 0").select("words").distinct().collect()]  # few: such items are short

    sizes = items.groupBy("item_id").agg(F.count_distinct("place").alias("size"))
    parts = items.join(sizes, "item_id").select("item_id", "size", "window", "words", F.col("place").alias("item_place"), F.col("values").alias("item_values"),
                                                F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    met = _windows(docs, "doc_id", bitmap, lengths).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")).join(
        parts, ["window", "words", "part"])

    # Windows of one alignment must put one value of the document for each value of the item.
    pairs = F.array_distinct(F.flatten(F.collect_list(F.arrays_zip("item_values", "values"))))
    runs_met = met.groupBy("doc_id", "item_id", "size", (F.col("place") - F.col("item_place")).alias("shift")).agg(
        F.collect_set("item_place").alias("places"), pairs.alias("pairs")).where(
        F.size("pairs") == F.size(F.array_distinct(F.col("pairs.item_values"))))
    places = F.size(F.array_distinct(F.flatten(F.collect_list("places"))))
    return runs_met.groupBy("doc_id", "item_id", "size").agg(
        places.alias("windows"), F.max(F.exists("pairs", lambda p: p["item_values"] != p["values"])).alias("changed")).where(
        F.col("windows") >= F.least(F.lit(ENOUGH), F.ceil(F.col("size") / 2))).select(
        "doc_id", "item_id", "windows", (F.col("windows") / F.col("size")).alias("coverage"), "changed")
