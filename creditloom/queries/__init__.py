"""Predefined queries over a directory of source tables.

Every public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. Those
that write results also take an output directory, which defaults to a new one under
``spark.checkpoint.dir``.
"""
