"""Operators that prepare text for training language models.

Each module holds one operator; ``words`` and ``frames`` hold what
several of them share.  ``queries`` applies the operators to whole tables.
"""
