"""Row-level transformations as Spark SQL expressions.

Each function takes and returns SQL expression strings for use with `selectExpr`, `where` or
`pyspark.sql.functions.expr`. Building a full record takes several hundred operations, many inside
array lambdas. A SQL string reaches the JVM in one call, whereas `Column` objects would need
thousands of round trips.
"""
