"""Operators that turn crawled documents and pages into language-model training data.

Each module holds one operator with its own general interface; ``queries``
applies them to whole tables. All of them treat null text as empty text and
read only the columns they name, so further columns of any name do no harm.
Rows whose id is null cannot be referred to in a result and get none.
"""
