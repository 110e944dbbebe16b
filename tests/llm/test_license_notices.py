"""Notices as they stand in source files and texts, made up for these tests."""

from salescope.llm import license_notices

FILLER = "some ordinary words about the weather in the north of the country and a long walk home "
TEXTS = {
    "GPL-3.0": "This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n"
               " * the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "LGPL-2.1": "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License",
    "ISC": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above",
    "MIT": "// SPDX-License-Identifier: MIT",
    "CC-BY-NC-SA-4.0": "# spdx-license-identifier: CC-BY-NC-SA-4.0",
    "BSD": "Redistribution and use in source and binary forms, with or without changes, are permitted provided that the following conditions are met:",
    "reserved": "(c) A. Body. ALL RIGHTS RESERVED.",
    None: "The permission to use this software is hereby not granted. The general public may license version 3 of the foundation's free text.",
}


def test_each_notice_is_found_wherever_it_stands(spark):
    rows = [(i * 100 + shift, " ".join(FILLER.split()[:shift]) + " " + text + " " + FILLER) for i, text in enumerate(TEXTS.values()) for shift in range(8)]
    found = sorted((r.doc_id, r.license) for r in license_notices.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found == [(i * 100 + shift, name) for i, name in enumerate(TEXTS) if name for shift in range(8)]


def test_passages_of_any_length_are_templates(spark):
    passage = " ".join(f"w{i}" for i in range(200))
    docs = spark.createDataFrame([(1, " ".join(passage.split()[90:115])), (2, " ".join(passage.split()[::2])), (3, passage)], "doc_id long, text string")
    assert {r.doc_id for r in license_notices.find_notices(docs, phrases=(), passages=(("own", passage),)).collect()} == {1, 3}
