"""Named queries and jobs.

Every query is a function ``(spark, tables) -> DataFrame`` where ``tables``
is the folder holding the input tables as Parquet (``ratings.parquet``,
``movies.parquet``, ...).  Jobs that read or write files take their folders
as arguments.
"""
