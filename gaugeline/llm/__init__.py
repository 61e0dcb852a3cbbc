"""Operators for preparing text corpora: quality, duplicates, contamination, packing, scoring.

Nothing else in the library imports this subpackage.
"""
