"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames;
``jobs`` holds one function per job over a folder of tables.
"""
