"""Named jobs and reports over a folder of tables.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame;
``tables_dir`` holds one ``<table>.parquet`` per input table.  Where a result
can be stated in plain SQL, a DuckDB-dialect SQL constant beside the function
states it over the same tables, and the tests compare the two.
"""
