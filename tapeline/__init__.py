"""Spark jobs for a market social-feed backend.

The package cleans and enriches polled posts, loads them idempotently into
stored tables, maintains user profiles and followed authors from the API
request log, serves personalized feeds for one user or for everyone at once,
summarizes tags and price series, and exports tables.  Every job is a
function from DataFrames to DataFrames on the public PySpark API.
"""

__version__ = "0.1.0"
