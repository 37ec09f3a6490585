"""Scalar functions as Spark SQL expressions.

Each function takes and returns SQL strings, so one definition works with ``selectExpr``, ``where``,
``F.expr`` and ``spark.sql``. External values must be escaped with ``text.literal``.
"""
