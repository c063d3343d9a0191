"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator with its general interface and one ready-to-run query that
takes ``(spark, tables_dir)``.
"""
