"""The jobs.  Each module exposes composable ``DataFrame`` functions and,
for every named query, a function ``(spark, tables_dir) -> DataFrame`` that
reads the input tables from ``tables_dir`` and returns the result."""
