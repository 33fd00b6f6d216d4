"""Operators that prepare text and vector corpora for training language models.

Each module holds one operator with its own interface; ``queries`` applies them
with production parameters to the tables of a data folder.  Per-row work runs in
tasks, either as SQL expressions or as numpy code over Arrow batches, and
everything that grows with the corpus is moved by Spark's own shuffles.
"""
