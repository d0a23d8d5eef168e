"""Operators that prepare text for language-model training.

Nothing outside this package imports it: the folder can be removed and the
reporting jobs keep working.
"""
