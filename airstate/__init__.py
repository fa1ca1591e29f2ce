"""Aircraft position analytics on Apache Spark.

``functions`` contains column expressions, ``operators`` and ``learning`` contain DataFrame
transformations, ``sources`` reads and writes tables, ``plans`` and ``streaming`` are the jobs that
keep a store up to date, and ``queries`` runs any of them over a directory of input tables.
"""

__version__ = "0.1.0"
