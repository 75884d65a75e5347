"""DataFrame operators.

- ``relational``: projections, filters, grouped extremes, totals, running sums, sorts.
- ``cleaning``: NaN markers, filling from peers, keeping one row per group, numbering repeats.
- ``ranking``: row numbers within groups that stay balanced when a group is huge.
- ``matching``: names matched to ids by prefix, listings combined by priority.
"""
