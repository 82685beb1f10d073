"""Row-level expressions.

Unless a module says otherwise, functions take and return Spark SQL expression strings, for use in
``selectExpr``, ``where`` or ``F.expr``. An order document has dozens of fields, and a SQL string reaches the JVM in
one Py4J call, whereas the equivalent tree of ``Column`` objects would take thousands.
"""
