"""End-to-end jobs: read tables from a folder, chain operators, return or write results.

Every ``(spark, data_dir)`` function here reads the input tables from
``data_dir`` (one Parquet file per table) and returns a lazy DataFrame.
"""
