"""tablecraft: cleaning and analysis jobs for business tables, written on Spark.

The package is organised by what a job needs:

* ``sources``    reading raw tables with declared schemas, writing result tables
* ``operators``  reusable DataFrame -> DataFrame steps (cleaning, ranking,
                 lifecycle funnels, list handling, row validation)
* ``functions``  column expressions shared by the operators and jobs
* ``plans``      the analyses of each business domain (loyalty, delivery,
                 subscriptions, layoffs, call centre)
* ``streaming``  incremental ingestion of new raw files with the same cleaning

Every job is lazy until its result is written or collected, and every step is
expressed with built-in Spark SQL expressions so that Catalyst can prune
columns, push filters into the Parquet scan and keep work inside generated code.
"""

__version__ = "0.1.0"
