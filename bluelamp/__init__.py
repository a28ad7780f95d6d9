"""bluelamp: Spark-native analytics over police open data.

The package turns monthly stop-and-search feeds, the force directory, its request log,
published statistics files and street-level crime data into DataFrames and reports:

* ``functions``  - column expressions (month arithmetic, outcome classes, JSON truthiness,
  geometry predicates, URL encoding);
* ``sources``    - readers and writers (tables, CSV, JSON, JDBC, snapshots, the monthly store,
  remote feed fetching);
* ``operators``  - DataFrame -> DataFrame building blocks (statistics, ingest, directory,
  mutations, crimes, snapshots, clustering, modelling);
* ``streaming``  - Structured Streaming jobs that keep results current;
* ``plans``      - end-to-end jobs that take ``(spark, data_dir)`` and return a DataFrame.
"""

__version__ = "0.1.0"
