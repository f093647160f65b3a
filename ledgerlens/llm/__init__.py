"""Operators that prepare text, pages and vectors as training data for language models.

Each module holds one operator with a general interface; :mod:`ledgerlens.llm.queries` applies
the operators to whole tables. Nothing else in the library depends on this subpackage.
"""
