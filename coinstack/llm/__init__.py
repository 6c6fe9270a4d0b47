"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface and a
``*_report`` function that applies it to the tables of a folder.
"""
