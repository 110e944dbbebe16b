"""License notices in documents, found by MinHash bands over overlapping word windows.

Templates are what notices say: phrases, of which every pair of neighbouring
words must be there, and long passages such as the grant of a license. Both are cut
into windows like the documents; of a passage's window ``HELD`` of the pairs
suffice, so notices with a changed word are found as well.

A document's windows are reduced to the pairs that occur in any template. Each
window gets ``BANDS`` minima, each a band of its own, and is joined on them
with the minima of the templates. The shortest template has two pairs, an eighth of the
most that a window holds, and yet shares a band with it with probability
0.9998. The pairs of the two are then compared exactly. Windows overlap so far that
each window of a template lies whole in one of them.

All steps are DataFrame operations. Case and punctuation do not matter. Null
and empty texts hold no notice; rows with a null doc_id are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.common import text_or_empty

# What notices say, by SPDX identifier or, where there is none, by a word for the terms.
PHRASES = (
    ("MIT", "the MIT License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License 2.0"),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("GPL-2.0", "GNU General Public License v2"),
    ("GPL-2.0", "GNU General Public License as published by the Free Software Foundation; either version 2"),
    ("GPL-3.0", "GNU General Public License, version 3"),
    ("GPL-3.0", "GNU General Public License v3"),
    ("GPL-3.0", "GNU General Public License as published by the Free Software Foundation, either version 3"),
    ("LGPL-2.1", "GNU Lesser General Public License, version 2.1"),
    ("LGPL-2.1", "Lesser General Public License as published by the Free Software Foundation; either version 2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License, version 3"),
    ("LGPL-3.0", "Lesser General Public License as published by the Free Software Foundation, either version 3"),
    ("AGPL-3.0", "GNU Affero General Public License, version 3"),
    ("AGPL-3.0", "Affero General Public License as published by the Free Software Foundation, either version 3"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("MPL-2.0", "Mozilla Public License, v. 2.0"),
    ("BSD", "a BSD-style license"),
    ("ISC", "under the ISC License"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC-BY-4.0", "under CC BY 4.0"),
    ("CC-BY-SA-4.0", "under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "under CC BY-NC 4.0"),
    ("CC-BY-ND-4.0", "under CC BY-ND 4.0"),
    ("CC-BY-NC-SA-4.0", "under CC BY-NC-SA 4.0"),
    ("CC-BY-NC-ND-4.0", "under CC BY-NC-ND 4.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    ("Unlicense", "free and unencumbered software released into the public domain"),
    ("reserved", "All rights reserved"),
)
# Source files name their license in one line.
IDENTIFIED = tuple((name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in PHRASES} - {"reserved"}))

# Grants and file headers that only one license has.
PASSAGES = (
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), "
            "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MPL-2.0", "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/"),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software"),
)

# Words in a window of a document and between the starts of two, and the share of a passage's pairs that a window must hold.
WINDOW = 17
STEP = 4
HELD = 0.8
BANDS = 64
# Pairs in a window of a template: as many as always lie whole in one window of a document.
TEMPLATE = WINDOW - STEP
WORDS = r"[\p{L}\p{N}](?:[\p{L}\p{N}.]*[\p{L}\p{N}])?"


def _word_pairs(text: Column) -> Column:
    """The hash of each two neighbouring words, in order."""
    words = F.regexp_extract_all(F.lower(text), F.lit(WORDS), F.lit(0))
    return F.zip_with(F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))),
                      F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.xxhash64(a, b))


def _bands(pairs: str) -> Column:
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda k: F.struct(k.alias("no"), F.array_min(
        F.transform(pairs, lambda pair: F.xxhash64(pair, k))).alias("least")))


def _templates(of: DataFrame) -> DataFrame:
    """license, wanted (the pairs of a window) and needed (how many of them) for the texts ``of`` (license, text, share)."""
    pairs = of.select("license", "share", _word_pairs(F.col("text")).alias("pairs"))
    last = F.greatest(F.size("pairs") - TEMPLATE, F.lit(0))
    starts = F.array_distinct(F.concat(F.sequence(F.lit(0), last, F.lit(TEMPLATE // 2)), F.array(last)))
    cut = pairs.select("license", "share", F.explode(F.transform(starts, lambda at: F.array_distinct(F.slice("pairs", at + 1, F.lit(TEMPLATE))))).alias("wanted"))
    return cut.select("license", "wanted", F.ceil(F.size("wanted") * F.col("share")).alias("needed"))


def find_notices(docs: DataFrame, phrases: tuple = PHRASES + IDENTIFIED, passages: tuple = PASSAGES) -> DataFrame:
    """doc_id, license, word (where the first window with such a notice begins) and windows, for ``docs`` (doc_id, text)."""
    texts = [(*phrase, 1.0) for phrase in phrases] + [(*passage, HELD) for passage in passages]
    templates = _templates(docs.sparkSession.createDataFrame(texts, "license string, text string, share double"))
    known = sorted({pair for row in templates.select("wanted").collect() for pair in row.wanted})  # grows with the templates only

    # As output of a generator the pairs are computed once a document; within the functions below they would be computed anew.
    words = docs.where("doc_id is not null").select("doc_id", F.explode(F.array(_word_pairs(text_or_empty("text")))).alias("pairs"))
    marked = words.select("doc_id", F.explode(F.array(F.transform("pairs", lambda pair: F.when(pair.isin(known), pair)))).alias("pairs")).where(
        F.exists("pairs", lambda pair: pair.isNotNull()))
    starts = F.sequence(F.lit(0), F.size("pairs") - 1, F.lit(STEP))
    windows = marked.select("doc_id", F.inline(F.filter(F.transform(starts, lambda at: F.struct(
        at.alias("word"), F.array_compact(F.slice("pairs", at + 1, F.lit(WINDOW - 1))).alias("held"))), lambda window: F.size(window["held"]) > 1)))
    banded = windows.select("doc_id", "word", "held", F.explode(_bands("held")).alias("band"))
    matches = banded.join(F.broadcast(templates.select("license", "wanted", "needed", F.explode(_bands("wanted")).alias("band"))), "band")  # BANDS rows a template
    return matches.where(F.size(F.array_intersect("wanted", "held")) >= F.col("needed")).groupBy("doc_id", "license").agg(
        F.min("word").alias("word"), F.count_distinct("word").alias("windows"))
