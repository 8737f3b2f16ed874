"""Operators that prepare text corpora for training language models.

Each module holds one operator over tables of documents, or of conversations;
:mod:`marketlens.llm.jobs` applies them to whole tables.
"""
