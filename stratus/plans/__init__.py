"""Runnable jobs and reports.

Every public function here takes ``(spark, root)`` where ``root`` is the lake
folder holding the tables (``<root>/<table>.parquet``), and returns the job's
result as a DataFrame.  Jobs that write keep their tables below the session's
checkpoint directory.
"""
