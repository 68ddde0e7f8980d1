"""Jobs: entry points of ``(spark, data_dir)`` that read the stored tables, pick parameters,
run the operators and write what a job must write."""
