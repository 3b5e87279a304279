"""Operators for preparing text corpora for language-model training.

Each module holds one operator on a DataFrame of documents and a function that
applies it to the ``documents`` (or ``pages``) table below a root folder.
"""
