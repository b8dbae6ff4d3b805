"""Operators that prepare text for training language models.

Each module holds one operator over a table of documents, conversations or vectors; the
module ``queries`` applies them to the tables of a folder.
"""
