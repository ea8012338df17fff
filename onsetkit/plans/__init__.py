"""Clinical jobs composed from the generic operators.

Each module holds ``DataFrame -> DataFrame`` functions plus ``*_job(spark,
data_dir)`` entry points that read the input tables and return the result.
"""
