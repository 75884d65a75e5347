"""Reading and writing.

- ``tables``: table folders of Parquet datasets and catalog tables.
- ``jdbc``: loading a database query and appending to a database table.
- ``stored_query``: SQL kept in files, with date parameters bound by Spark.
- ``sinks``: typed tables, appends, snapshots, stored views, CSV exports.
- ``file_ops``: listing, copying and filing files on executors.
"""
