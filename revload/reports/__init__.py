"""Reports on the gold fact table and the silver tables. Each takes and returns DataFrames.

The fact table has one row per company and calendar month, and windows over it are partitioned by
company.
"""
