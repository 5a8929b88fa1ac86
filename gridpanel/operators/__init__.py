"""Reusable, table-agnostic ``DataFrame -> DataFrame`` operators.

Columns are passed by name, and the names should be plain SQL identifiers.
"""
