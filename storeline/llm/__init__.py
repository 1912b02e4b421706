"""Operators that turn a crawl into training data for language models.

Each module holds one operator on a table of documents; ``queries`` applies
them to a folder of tables. Nothing outside this package imports it.
"""
