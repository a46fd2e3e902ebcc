"""carelake: Spark-native analytics over clinic medical-record feeds.

The raw feeds arrive as comma-separated text lines (patients, prescriptions,
diagnoses, plus a legacy export).  The library turns them into validated,
typed DataFrames and answers operational and epidemiological questions over
them with DataFrame plans that Catalyst can optimise and that scale out with
the cluster.

Layout:
  functions/  column expressions for parsing and dates
  sources/    readers and writers for the line tables
  operators/  reusable DataFrame -> DataFrame building blocks
  plans/      the named analyses, with reference SQL where it states them
  streaming/  incremental versions of the loads and running aggregates
  jobs        entry points taking (spark, data_dir)
"""

__version__ = "0.1.0"
