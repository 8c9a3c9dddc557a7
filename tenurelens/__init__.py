"""tenurelens: academic payroll, teaching-review and publication analytics on Spark.

The package is a set of plain functions from DataFrames to DataFrames:

* ``operators``  - the building blocks (roster, ratings, forecasting, page
  extraction, article search, fetch-log analysis);
* ``functions``  - Column expressions and the small HTML walker the
  extraction jobs run inside Arrow batches;
* ``sources``    - declared schemas, table readers and the storage sinks;
* ``plans``      - end-to-end jobs that read a folder of tables and return
  a result DataFrame;
* ``streaming``  - the continuous fetch-log monitor.
"""

__version__ = "0.1.0"
