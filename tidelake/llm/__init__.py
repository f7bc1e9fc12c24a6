"""Corpus preparation for language-model training: page text, filters, dedup, mixing, tokens.

Each module holds one operator with its own interface, and a ready-made job over a folder of
standard tables, ``(spark, tables_dir) -> DataFrame``.
"""
