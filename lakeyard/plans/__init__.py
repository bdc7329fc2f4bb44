"""Ready-made reports and jobs over the warehouse's raw tables. Each public
function takes the session and the folder holding the raw tables.

- ``star``: sales-star reports; ``star_load``: the star load and promotions.
- ``multisource``: club and property integration, feed reload, warehouse views.
- ``activity``: app-event loading, activity levels, funnels, streaming counts.
- ``orders``: ETL and ELT of order extracts, audit, quality and history.
- ``changes``: change capture, current state, snapshot diffs, streaming counts.
"""
