"""skewlog: generate and profile skewed network access logs on Spark.

The library builds synthetic access logs whose addresses, domains and URLs mix
a small "hot" pool of frequent values with a large "cold" pool of rare values in
exact proportions, draws timestamps from piecewise-uniform distributions, and
profiles real or generated logs with frequency reports.  It also parses IPv4
addresses and labelled address ranges and joins logs against them.

Every job is a plain function that takes DataFrames (or a table folder) and
returns a DataFrame built from Spark's own expressions, so Catalyst plans it and
the work scales with the cluster.  Random choices are pure functions of
``(seed, tag, row key)``, which makes every result reproducible at any
partitioning.

Sub-packages:

* ``functions``  column expressions: hashing draws, IPv4, calendar, log text.
* ``sources``    readers and writers: tables, value lists, log text, reports.
* ``operators``  table jobs: sampling, generation, profiling, ranges, audits.
* ``plans``      end-to-end jobs driven by stored workload settings.
* ``streaming``  Structured Streaming versions of the profiling jobs.
"""

__version__ = "0.1.0"
