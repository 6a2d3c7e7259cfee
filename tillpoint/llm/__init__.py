"""Preparing text corpora for training language models: each module is one operator over
DataFrames, and ``jobs`` applies them to the tables of a folder."""
