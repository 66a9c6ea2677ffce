"""The warehouse's jobs: staging, data-quality checks, star schema, mart, metrics.

Every function takes DataFrames and returns a lazy DataFrame; the ``*_job``
functions take a session and a folder of raw Parquet tables and run one job
end to end over whole tables.
"""
