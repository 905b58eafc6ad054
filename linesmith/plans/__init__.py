"""Table-level batch jobs and reports: ``job(spark, tables_dir, ...) -> DataFrame``.

``tables_dir`` holds the delivered tables as ``<name>.parquet``. Jobs that
write output take the target path as a parameter. Table-level jobs default to
``mode="drop"`` for malformed lines so reports run over dirty deliveries;
the operators underneath default to ``"fail"`` and take the mode through.
"""
