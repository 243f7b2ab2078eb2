"""Reports and jobs, each exposed as a function ``(spark, inputs) -> DataFrame``.

``inputs`` is a table directory path, or an ``Inputs`` pointing to note folders or a history table.
Jobs that write use scratch storage here and return their output; the input is never modified.
Each module has a companion ``<module>_sql.py`` with equivalent DuckDB SQL, which the tests use as
a reference.
"""

from datetime import date

# Snapshot date assumed for the files in a table directory when the caller does not specify one.
DEFAULT_RUN_DATE = date(2024, 1, 15)
