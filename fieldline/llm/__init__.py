"""Preparing text corpora for training language models.

Every module holds one operator on DataFrames and the job that applies it to the
``documents`` or ``pages`` table of a folder. Nothing outside this package imports it.
"""
