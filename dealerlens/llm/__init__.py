"""Operators that prepare text for training language models.

Each module holds one operator over a table of documents (or web pages) and
is independent of the dealer reports.  ``jobs`` has one
``(spark, tables_dir)`` entry point per operator.
"""
