"""lakeyard: a PySpark data-warehousing library.

Functions take and return DataFrames. They cover loading and cleansing raw
extracts, integrating several sources into facts at several levels of detail,
keeping current-state tables up to date through upserts and change data
capture, auditing and reconciling loads, and answering star-schema questions
with rollups, cubes, rankings and activity metrics.

Sub-packages:

- ``sources``: reading and writing files, JDBC, catalog tables.
- ``functions``: column expressions (dates and times, text, output schemas).
- ``operators``: reusable table operators (cleansing, joins, aggregation,
  ranking, loading, quality, cube navigation, change data).
- ``streaming``: Structured Streaming jobs over change topics and events.
- ``plans``: ready-made reports and jobs over the warehouse's raw tables.
- ``session``: recommended settings, shared folders and lineage cutting.

Run ``python -m lakeyard --list`` for the reports and jobs by name.
"""

__version__ = "0.1.0"
