"""claimledger: Spark jobs for quarterly health-insurer expense filings.

The package turns raw ledger lines (as delivered inside quarterly archives),
the insurer registry, crawled directory listings and lookup requests into
cleaned expense tables, data-quality findings, a star schema and batch
answers to lookup requests.  Every job is a composition of DataFrame
operations so that Catalyst and adaptive execution plan it for the cluster.

Layout:

* ``functions``  column expressions (cleaning, parsing, validation, formats)
* ``sources``    readers and writers (ledger lines, archives, listings, CSV)
* ``operators``  reusable DataFrame operators (joins, ranking, constraints)
* ``plans``      end-to-end jobs built from the above
* ``streaming``  Structured Streaming and restartable variants of the jobs
* ``jobs``       one function per named job, taking ``(spark, data_dir)``
"""

import sys

from pyspark import cloudpickle

# Code that runs in Python workers (archive reading and writing, pattern
# search) is pickled by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
