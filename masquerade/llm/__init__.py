"""Operators and jobs that turn a table of documents into language-model training data.

The operators work on a DataFrame with a ``doc_id`` and a ``text`` column and
keep whatever other columns the caller has.  ``jobs`` applies them to a folder
of tables.
"""
