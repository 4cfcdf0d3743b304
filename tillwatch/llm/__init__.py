"""Operators that preprocess a text corpus for language model training.

A *document* is a row with ``doc_id`` and ``text`` columns. Unless documented otherwise, an operator returns each input
row exactly once, with all its columns plus the output columns. An output column overwrites an input of the same name.
"""
