"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames; ``jobs`` applies them to the
corpus tables of a folder. Across the operators a row whose ``doc_id`` is NULL
counts as a document with the largest possible id, a NULL text is an empty
text unless an operator says otherwise, and columns an operator adds replace
columns of the same name.
"""
