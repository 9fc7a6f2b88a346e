"""Predefined jobs and reports over an archive directory (see `sources.archive`).

Every plan is a function `(spark, data_dir) -> DataFrame` in one of the `queries` modules. Plans that
write data use a new directory under `spark.checkpoint.dir`, or `output` if they accept it.
A `.sql` file next to a plan holds the equivalent DuckDB query; `plans.catalogue` assembles it.
"""
