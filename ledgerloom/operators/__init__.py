"""Reusable ``DataFrame -> DataFrame`` operators.

They take column names as arguments and compose with ``DataFrame.transform``;
none of them knows the sales warehouse's tables.
"""
