"""Column builders: everything here returns a ``pyspark.sql.Column``.

They compile to Spark SQL expressions, so they run inside whole-stage code
generation and never call back into Python per row.
"""
