"""Jobs that turn API responses for yearly indicators (e.g. population) into snapshots and figures.

Jobs that read snapshots accept ``ingested``, the ``target`` path of previous ingest runs. Snapshots
stored there are read in addition to those in the ``snapshot_files`` input table.
"""
