"""Runnable queries and whole jobs.

Every public query function takes ``(spark, data_dir)``: it reads the raw
tables of that folder (``maintenance_invoices``, ``rental_listings``,
``rental_activity`` as Parquet) and returns a DataFrame. Beside each query
stands, where SQL can state the result, a DuckDB query over the same raw
tables that the test suite compares it with.
"""
