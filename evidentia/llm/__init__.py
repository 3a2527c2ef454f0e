"""Operators that prepare text for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them to the
tables ``documents``, ``pages``, ``benchmark`` and ``labels`` of a folder.
"""
