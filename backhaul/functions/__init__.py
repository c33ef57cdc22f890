"""Scalar SQL expression builders.

Each takes and returns Spark SQL strings for use in ``selectExpr``, ``F.expr`` or ``with_sql_columns``.
Tables here have 60 to 150 columns, and building a projection from strings takes one JVM call per
column instead of one per operator. All expressions compile to built-in functions.
"""
