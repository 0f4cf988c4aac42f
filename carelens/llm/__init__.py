"""Operators that prepare text for training language models.

Each module is one operator over a table of documents; ``queries`` applies them to a
folder of tables.  Nothing else in the library imports this package.
"""
