"""Reusable column expressions.

Each function takes column names or SQL expressions and returns a ``Column`` built only from Spark
built-in functions. None of them raises on malformed data, whether or not ANSI mode is enabled.
"""
