"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over any DataFrame
that has an id and a text column; ``queries`` applies them to the
``documents`` table with production parameters.
"""
