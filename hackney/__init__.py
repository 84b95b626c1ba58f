"""hackney: taxi and for-hire-vehicle analytics on Spark.

The package turns raw trip files and registry extracts into a cleaned star
schema, checks its quality and computes trip, dispatch, fleet and compliance
marts.  Every operator is a DataFrame-to-DataFrame function, so it composes
with ordinary Spark code and runs unchanged from a laptop to a cluster.

Sub-packages:

* ``sources``   - readers and writers: raw tables, paged JSON APIs, monthly
  trip files, dated snapshots and JDBC databases.
* ``functions`` - column expressions: name normalisation, number and clock
  text cleaning, strict casts, exact order statistics.
* ``operators`` - table operators: dimensions, profiling, imputation and
  data-quality checks.
* ``plans``     - marts, dashboard queries and feed jobs built from the above.
* ``streaming`` - exactly-once incremental loading of newly arrived files.
"""

__version__ = "0.1.0"
