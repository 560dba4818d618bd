"""riskloom: 30-day hospital readmission-risk analytics on Apache Spark.

The package turns raw encounter extracts and landed CSV files into scored,
labelled and profiled tables.  Everything is a DataFrame-to-DataFrame
function so that Catalyst can prune, push down and pipeline the work:

* ``riskloom.functions`` -- column expressions (text cleanup, start-time
  parsing, clinical ranges, age bands).
* ``riskloom.sources`` -- readers for parquet tables, landed CSV drops and
  feature manifests.
* ``riskloom.operators`` -- scoring, cohort aggregates, patient views,
  evaluation, importance and data-quality operators.
* ``riskloom.plans`` -- named batch jobs taking ``(spark, data_dir)``.
* ``riskloom.streaming`` -- Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
