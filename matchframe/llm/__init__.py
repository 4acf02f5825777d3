"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator on the tables ``documents``, ``pages`` or
``conversations``; ``jobs`` binds them to a table folder.
"""
