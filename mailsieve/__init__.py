"""mailsieve: build, publish and apply blocklists of throwaway e-mail domains on Spark.

The package is a set of plain functions from DataFrames to DataFrames:

* ``sources``   reading the raw tables, the feed catalog, fetch states and published snapshots;
* ``functions`` column expressions shared by the operators (text, domain rules, addresses);
* ``operators`` extraction, validation, merging, policy, DNS checks, curation and screening;
* ``plans``     the composed daily build and the named jobs built on it;
* ``streaming`` Structured Streaming versions of ingestion, discovery and screening.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
