"""Builders for scalar Spark SQL expressions.

Each function takes SQL expression strings and returns one, for use in `selectExpr`, `where` or `expr`.
Cleaning an extract requires hundreds of expressions, and a string needs one JVM call whereas `Column` objects need
several each. Everything runs as built-in expressions, with no Python UDFs.
"""
