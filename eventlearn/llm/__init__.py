"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame and returns a DataFrame, and each module
also holds the job that applies its operator to a folder of tables.
"""
