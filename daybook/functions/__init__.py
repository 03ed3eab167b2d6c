"""Column-level expression helpers.

Expressions are written as Spark SQL strings. These helpers take and return SQL strings, and `named_exprs`
converts them to columns, so an expression costs one JVM call regardless of its length.
"""
