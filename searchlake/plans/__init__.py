"""Runnable jobs: each takes a SparkSession and the folder of input tables.

``reports`` holds the read-only queries, ``ingest`` the daily and first-load
ingest, ``maintenance`` the progress-log cleanups, rebuilds, fact-table
migration and table swap.  Jobs that write keep their tables in a fresh
``Workspace`` under the cluster's shared folder and return what they stored.
"""
