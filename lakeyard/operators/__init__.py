"""Reusable table operators: each takes DataFrames and column names and
returns a DataFrame (or a small report), built only from Spark's own
DataFrame functions.

- ``cleanse``: typing, trimming, first/latest line per key, clipping, domains.
- ``joins``: size-checked broadcasts, star joins, horizontal integration.
- ``aggregates``: subtotals, grouping sets, statistics, exact median, sketches.
- ``ranking``: top-k, ranks within groups, period comparisons, numbering.
- ``setops``: vertical stacking and labelled counts.
- ``activity``: event levels, active users, funnels, load batches.
- ``loading``: upserts, keyed updates, soft deletes, Type 2 history, audit rows.
- ``quality``: constraints, foreign keys, checks, profiles, reconciliation.
- ``cube``: levels, slices, dice, pivots, drill-through, member grids.
- ``changes``: change records decoded and applied, snapshot diffs.
"""
