"""Operators that turn raw text, pages and conversations into language-model training data.

Each module holds one operator with its own general interface, followed by the
job (spark, source_dir) that applies it to a whole source table. Nothing
outside this package imports it.
"""
