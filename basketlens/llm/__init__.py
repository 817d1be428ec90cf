"""Operators that prepare text for training language models, and their queries.

Nothing else in the library imports this subpackage.
"""
