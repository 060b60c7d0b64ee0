"""parcelscope: late-delivery analytics and data-quality jobs for marketplace order tables.

Every job is a plain Spark DataFrame transformation:

* ``sources``   read the raw tables (Parquet or headed CSV) and write results;
* ``functions`` column expressions shared by the jobs (time parsing, rounding, bins);
* ``operators`` DataFrame -> DataFrame building blocks (cohort, rollups, checked joins,
  grouped rates, contract validation, relationship audit, profiling, quantiles);
* ``plans``     end-to-end jobs of the form ``job(spark, base_dir, ...) -> DataFrame``;
* ``streaming`` Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
