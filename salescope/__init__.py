"""Sales analytics and segmentation for a wholesale liquor market, on Spark.

The package cleans raw invoice lines, reports on regions, vendors, products,
stores and trends, tiers stores by rule, clusters sales with k-means, keeps
cleaned tables current from a delivery feed and exports results for dashboards.

Layout:

* ``functions`` - column expressions: text parsing, exact rounding, keyed sampling.
* ``sources``   - table readers, the raw invoice schema and writers.
* ``operators`` - DataFrame-to-DataFrame building blocks (cleaning, reports,
  tiers, data quality, register and catalog checks, approximate statistics, clustering).
* ``plans``     - end-to-end jobs that read tables by folder and write outputs.
* ``streaming`` - Structured Streaming jobs over the invoice feed.
"""

__version__ = "0.1.0"
