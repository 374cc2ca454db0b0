"""Operators that prepare text for training language models.

Each module holds one operator and, at its end, the job that applies it to a folder
of tables.
"""
