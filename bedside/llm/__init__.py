"""Operators that prepare text and vectors as training data.

Every operator takes a DataFrame and the names of the columns it reads, and
returns a DataFrame.  ``jobs`` applies them to the ``documents`` and
``embeddings`` tables of a data folder.
"""
