"""Operators that prepare text for training language models.

Each module holds one operator with a general interface; ``queries`` holds
the jobs that apply them to a folder of tables. Nothing else in the library
imports this package.
"""
