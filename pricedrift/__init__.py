"""pricedrift: track how mean prices per group move between daily snapshots, on Spark.

Subpackages:

* ``functions``: column expressions (price parsing, UTC dates, percentage change, formatting)
* ``sources``: landing folders and tables, upload notifications, the summary store, CSV export
* ``operators``: snapshots, comparisons, alert text and data-quality reports
* ``plans``: end-to-end refreshes, stored partial sums and ready-to-run reports
* ``streaming``: Structured Streaming refreshes and watches
"""
