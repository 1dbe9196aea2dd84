"""PySpark jobs for keyed amount series and table-catalog inventories.

Two families of jobs, all built from DataFrame and SQL operations:

* trailing sums and averages over keyed time series, by rows or by calendar
  span, from typed tables or from delivered ``;``-delimited files;
* inventories of a table catalog -- one table describing tables, one describing
  columns -- built from a live catalog or from landed crawl dumps and exported as
  timestamped CSV snapshots.

Subpackages: ``sources`` (readers and catalog crawl), ``functions`` (column
expressions), ``operators`` (DataFrame -> DataFrame steps), ``sinks`` (table and
file writers), ``plans`` (whole jobs taking ``(spark, data_dir)``) and
``streaming`` (file-stream ingestion).
"""

__version__ = "0.1.0"
