"""tablecraft: cleaning, analysing and reporting on tabular data with Spark DataFrames.

Subpackages:

- ``functions``: column functions (counts held as text, percentages, dates, addresses).
- ``operators``: DataFrame operators (grouped extremes, running sums, filling from peers,
  duplicate removal, prefix matching of names to ids, listings by priority).
- ``sources``: reading tables, JDBC and stored SQL; writing tables, snapshots, views,
  CSV exports, and copying or filing files on executors.
- ``plans``: end-to-end reports and jobs per workload (epidemic, property sales, refunds,
  call recordings, weather).
- ``streaming``: the same jobs kept current with Structured Streaming.

``python -m tablecraft list`` shows every job of a table folder; ``run`` executes one.
"""

__version__ = "0.1.0"
