"""Row-level expression helpers based on Spark's built-in functions.

Each helper takes and returns Spark SQL expression strings. These can be composed in
``selectExpr``, ``where``, lambdas and ad hoc SQL, and are sent to the JVM in one call regardless
of how many columns the feed has.
"""
