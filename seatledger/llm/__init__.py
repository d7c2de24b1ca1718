"""Preparing text corpora for training language models, as Spark jobs.

Operators take DataFrames and return DataFrames; ``jobs`` applies them to the
corpus tables stored under a folder.
"""
