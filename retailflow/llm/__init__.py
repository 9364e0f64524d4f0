"""Operators that prepare text for training language models.

Each module holds one operator with a general interface and, below it, the job
that applies the operator to the tables of one root folder.
"""
