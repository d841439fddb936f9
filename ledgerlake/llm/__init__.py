"""Operators that prepare text corpora for language-model training.

Input tables may have any other columns; only names that begin with `__tmp_` are reserved.
"""
