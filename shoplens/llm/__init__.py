"""Operators that prepare text for training language models.

Each module holds one operator and a function of (spark, folder) that applies
it to the whole table it is meant for.  Nothing else in the library imports
this subpackage.
"""
