"""DataFrame operators: functions from DataFrames to DataFrames.

Column names are parameters with the data's own names as defaults, so the
operators work on any table of the same shape.
"""
