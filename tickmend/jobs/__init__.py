"""Built-in jobs. Each takes `(spark, data_dir, settings)`, reads its input tables and returns a DataFrame.

Jobs that persist data write under `settings.output` and return the result read back from there.
"""
