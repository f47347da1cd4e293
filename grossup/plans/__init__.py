"""Job definitions that compose operators over a directory of input tables.

Every job is called as ``job(spark, data_dir, settings)``. It writes its tables, exports and
reports to the run's workspace and returns its main result.
"""
