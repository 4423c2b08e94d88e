"""Prepare a text corpus for training a language model.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, null text is treated as empty, null ids are handled like any other id, empty input produces
empty output, and extra columns are never read, regardless of their names. Texts are never split, so
a task needs enough memory for a few megabytes of text or for the longest document.
"""
