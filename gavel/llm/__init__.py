"""Operators that prepare text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames;
``gavel.llm.queries`` applies them to whole tables of a folder.
"""
