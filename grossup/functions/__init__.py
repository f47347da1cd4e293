"""Row-level expressions that use only Spark's built-in functions.

Expressions are Spark SQL strings, for use with ``where``, ``selectExpr`` and ``F.expr``. Most projections
here rewrite fifty or more columns, and a SQL string takes one JVM call per column, whereas a
``Column`` tree takes one per node.
"""
