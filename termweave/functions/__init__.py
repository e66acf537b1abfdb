"""Column expressions composed of Spark built-in functions.

Expressions with nested lambdas are written in SQL and take column names or SQL strings as
arguments. This is more readable and avoids the thousands of JVM calls needed to build the
equivalent ``Column`` objects.
"""
