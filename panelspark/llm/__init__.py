"""Operators for preparing language-model training text.

Each module holds one operator with a general interface (DataFrames and
parameters in, texts, spans or pairs out) and the job that applies it to the
tables of a data folder.
"""
