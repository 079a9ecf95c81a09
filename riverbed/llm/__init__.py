"""Operators that prepare text for training language models.

Each module holds one operator that takes and returns DataFrames;
``riverbed.llm.queries`` applies them to whole tables.
"""
