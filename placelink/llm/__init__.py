"""Prepare text corpora for language model training. Nothing else in the library depends on this package.

Every operator takes DataFrames and returns a DataFrame. ``jobs`` applies them to a folder of the standard text tables.
"""
