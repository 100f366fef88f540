"""Builders for scalar and aggregate Spark SQL expressions.

Each helper takes SQL expression strings and returns one for use in ``selectExpr``, ``where`` or
:func:`rosterlake.functions.sql.aliased_columns`. A string reaches the JVM in one call, whereas
building the same expression from ``Column`` objects takes hundreds. All expressions compile to
built-in functions; none runs Python on an executor.
"""
