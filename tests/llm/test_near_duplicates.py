"""Groups of near duplicates against a comparison of all pairs."""

import random

import pytest

from salescope.llm import near_duplicates


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def expected(texts):
    """The smallest id reachable from each id, by all pairs that share a shingle."""
    sets, holders, group = {k: shingles(text) for k, text in texts.items()}, {}, {k: k for k in texts}

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    for k in sorted(sets):
        shared = {}
        for x in sets[k]:
            for other in holders.setdefault(x, []):
                shared[other] = shared.get(other, 0) + 1
            holders[x].append(k)
        for other, n in shared.items():
            if 100 * n >= 75 * (len(sets[k]) + len(sets[other]) - n):
                a, b = sorted((root(k), root(other)))
                group[b] = a
    return {k: root(k) for k in texts}


def edited(draw, words, changes):
    words = list(words)
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"w{draw.randrange(10**6)}"
    return words


@pytest.mark.parametrize(("small", "many"), [(near_duplicates.SMALL, near_duplicates.MANY), (4, 10)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, small, many):
    # Made-up texts: chains of edits, two large groups that resemble each other, and a passage that many share.
    monkeypatch.setattr(near_duplicates, "SMALL", small)
    monkeypatch.setattr(near_duplicates, "MANY", many)
    draw = random.Random(8)
    first = [f"w{draw.randrange(10**6)}" for _ in range(200)]
    second = edited(draw, first, 9)
    texts = [edited(draw, base, draw.randrange(4)) for base in (first, second) for _ in range(30)]
    for _ in range(30):
        texts.append(edited(draw, texts[-1], 4))
        texts.append(first[:60] + [f"w{draw.randrange(10**6)}" for _ in range(90)])
    draw.shuffle(texts)
    texts = {i: " ".join(words) for i, words in enumerate(texts, 1)}
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == expected(texts)
