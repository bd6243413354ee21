"""Operators that clean, measure and mix text for training language models.

Each module holds one operator from DataFrame to DataFrame; ``jobs`` binds them to the
tables of a data folder.
"""
