"""Builders for scalar Spark SQL expressions.

Each function takes column names or SQL expressions and returns a SQL expression for
`selectExpr`, `where` or `F.expr`. All compile to built-in JVM code. Using strings lets a plan
over 28 columns reach the JVM in a handful of Py4J calls instead of thousands, and allows the
same expressions to be embedded in `spark.sql` queries.

Parsers such as `try_parse_date` return null for invalid input and never raise, regardless of
the session's ANSI mode or time zone.
"""
