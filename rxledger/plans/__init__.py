"""Entry points for all reports and jobs: functions of `(spark, data_dir)` that return the result.

A plan loads the tables from `data_dir` (a directory or `catalog:NAME`), fills in default parameters
and calls the operators. Plans that write output take an `out_dir`, which defaults to a new
directory under `spark.checkpoint.dir`. The CLI exposes each plan by its function name.
"""
