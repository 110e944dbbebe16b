"""The parts of the operators that need no table, against brute force and hand-made cases."""

import random

import pytest

from salescope.llm import exact_index, main_text, template_leaks, toxic_passages


def test_directory_splits_overfull_buckets_only():
    buckets = exact_index.directory({0: 50, 1: 60, 5: 10}, capacity=100, max_depth=3)
    assert buckets == [0, 1, 2, 2, 3, 3, 3, 3]


def test_segments_are_the_best_ones():
    draw = random.Random(2)
    for _ in range(200):
        scores = [draw.choice((-1.0, -1.0, 2.5, 1.5)) for _ in range(draw.randrange(1, 14))]
        hits = [(i, s) for i, s in enumerate(scores) if s > 0]
        best = max((sum(scores[i:j]) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=0)
        found = toxic_passages.segments(hits, 1.0)
        assert max((s for *_, s in found), default=0) == pytest.approx(max(best, 0))


def test_cut_is_the_cheapest_labelling():
    draw = random.Random(3)
    for _ in range(150):
        n = draw.randrange(1, 8)
        odds = [draw.uniform(-2, 2) for _ in range(n)]
        edges = [(i, j, draw.uniform(0, 1.5)) for i in range(n) for j in range(i) if draw.random() < 0.6]

        def cost(label, odds=odds, edges=edges):
            return sum(abs(o) for o, x in zip(odds, label) if (o > 0) != x) + sum(w for i, j, w in edges if label[i] != label[j])

        best = min(cost([bool(k >> i & 1) for i in range(n)]) for k in range(1 << n))
        assert cost(main_text.cut(odds, edges)) == pytest.approx(best)


def test_page_without_what_surrounds_the_article():
    # A made-up page.
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><header><h2>Site</h2></header><nav><a href=x>Home</a></nav>
    <div class="cookie-notice">We use cookies.</div><form action=s><article><h1>A&amp;B</h1><p>First <b>bold</b>
    text.<p>Second.</article></form><aside>More</aside><section id="comments"><article><p>I liked this long article very much, thanks.</p></article></section>
    <footer>&copy; x</footer>"""
    assert main_text.main_text(page, {}) == "A&B\nFirst bold text.\nSecond."


def test_templates_match_other_numbers_and_names():
    known = template_leaks.TemplateWords()
    one, two = ({w["window"] for w in template_leaks.find_windows(text, known, None)} for text in (
        "A train with Anna leaves at 12 km from the old town and walks back home.", "A train with Bert Miller leaves at 7.5 miles from the old town and walks back home."))
    assert one and one == two
