"""Jobs over the landed tables, one function ``(spark, base_dir)`` per job."""
