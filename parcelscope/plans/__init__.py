"""End-to-end jobs: ``job(spark, base_dir, ...) -> DataFrame``, with the SQL that states
each job's expected result where it can."""
