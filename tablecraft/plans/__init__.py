"""End-to-end reports and jobs, one module per workload.

Each module offers functions of DataFrames (the logic) and jobs of ``(spark, folder)``
that read a table folder, with DuckDB reference SQL beside the reports it states exactly.
"""
