"""Spark SQL expressions for text, dates, names, links, geometry and issue codes.

Each function takes column names or SQL expressions and returns an SQL expression, for use in
``selectExpr``, ``where``, ``F.expr`` or ``with_columns``. A facet built this way needs only a few
Spark calls; equivalent ``Column`` operators need thousands, adding seconds before execution starts.
"""
