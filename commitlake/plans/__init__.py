"""The jobs.  Each module holds DataFrame-to-DataFrame functions, a ``*_job``
wrapper taking ``(spark, data_dir)`` that reads the exports, and where a plain
SQL statement can state the result, that SQL as a constant for tests."""
