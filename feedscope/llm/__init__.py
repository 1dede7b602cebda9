"""Preparing text corpora for language-model training.

Each module holds one operation on a table of texts, as a function from
DataFrame to DataFrame; ``corpus`` applies them to the stored tables.
"""
