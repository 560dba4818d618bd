"""Named jobs.  Each takes ``(spark, data_dir)`` -- a folder holding the
parquet tables -- and returns the job's result as a DataFrame.  Jobs that
publish tables write them under the session's shared folder
(``spark.checkpoint.dir``)."""
