"""Benchmark items that have no template window of their own."""

import numpy as np

from salescope.llm import template_leaks

# Made-up items: short questions, and one of numbers and names.
ITEMS = [(1, "What is the capital of Australia?"), (2, "Who wrote The Old Man and the Sea?"), (3, "Sort 3 Anna 4 Bert 5 Carl 6 Dora 7 Eve 8 Finn"), (4, " - "), (5, "")]


def test_items_without_windows_are_found_by_their_exact_words(spark):
    docs = [(1, 'Quiz: "What is the capital of Australia?" Canberra. What is the capital of Australia?'), (2, "What is the capital of Austria?"),
            (3, "who wrote the old man - and the sea"), (4, "Now sort 3 Anna 4 Bert 5 Carl 6 Dora 7 Eve 8 Finn."), (5, "Sort 3 Anna 4 Bert 5 Carl 6 Dora 7 Eve 8 Gina"), (6, " - ")]
    leaks = template_leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.windows, r.coverage, r.changed) for r in leaks.collect()} == {(d, i, 1, 1.0, False) for d, i in ((1, 1), (3, 2), (4, 3))}


def test_texts_handled_together_hold_what_each_holds_alone():
    text = "The 3 km road to Anna Berg was closed. Visitors took 20 minutes more on the old path, as said before! (Yes.)"
    texts = ["", text, "Berg", text.lower(), " - ", "12 km", text * 2, "", "km 5"]
    known = template_leaks.TemplateWords()
    every = np.full(template_leaks.BITMAP // 8, 255, np.uint8)
    for bitmap, lengths in ((None, ()), (every, ()), (every, (1, 3))):
        assert list(template_leaks.find_in_all(texts, known, bitmap, lengths)) == [template_leaks.find_windows(t, known, bitmap, lengths) for t in texts]
