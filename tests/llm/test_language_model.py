"""Counts and scores of the language model against plain counts, and its gain over them on texts it has not seen."""

import math
import random
from collections import Counter

import pytest

from salescope.llm import maxent_model


def test_base_scores_are_those_of_counts_and_context_helps(spark):
    # Made-up texts in which each word tells much about the next.
    draw, texts = random.Random(5), {}
    for i in range(400):
        word, words = draw.randrange(300), []
        for _ in range(draw.randrange(60)):
            words.append(f"{'Wort' if word % 2 else 'word'}{word}")
            word = (word * 7 + draw.randrange(3)) % 300
        texts[i] = " ".join(words) or None
    rows = [(i, text, i % 5 == 1) for i, text in texts.items()]
    scored = {r.doc_id: r for r in maxent_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}

    def tokens(text):
        return [*(text or "").lower().split(), None]

    counts = Counter(t for _, text, held_out in rows if not held_out for t in tokens(text))
    total = sum(counts.values())
    for i, text, _ in rows:
        own = tokens(text)
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        r = scored[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), total) and r.base_score == pytest.approx(base)
    held_out = [r for r in scored.values() if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
