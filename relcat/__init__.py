"""relcat: a Spark catalogue of database-driver releases and the native libraries they ship.

The package turns landed release listings, artifact-store listings and the facts scanned
out of each archive (members, exported symbols, link entries, printable strings) into five
catalogue tables (drivers, releases, libraries, symbols, dependencies) and answers
questions about them. Every job is a DataFrame plan; nothing is collected to the Spark
driver except single scalars.

Layout:

- ``sources``: reading the input tables, the registry, landed listings, the artifact
  store, and writing / reopening the catalogue.
- ``functions``: column expressions for tags, versions, ranges, globs, asset names,
  dependencies, language votes and function-head decoding.
- ``operators``: DataFrame-to-DataFrame jobs (classification, rollups, reports,
  exploration).
- ``plans``: whole jobs wired from the operators (catalogue build, refresh, download
  planning, language branch, report site).
- ``streaming``: the artifact stream that keeps the libraries table current.
"""

import sys

from pyspark import cloudpickle

from relcat.session import get_session

# Python workers start in whatever folder the cluster gives them, where this package may
# not be importable; ship the few functions they run (pandas UDF bodies) by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["get_session"]
