"""obsflow: weather-observation notification pipeline on Apache Spark.

Landed broker messages become validated, de-duplicated notifications; their
data files are obtained and verified, expanded into one row per measured
quantity, flattened into long-format records and archived incrementally as
ORC.  Every step is a ``DataFrame -> DataFrame`` function that works on batch
and streaming frames alike.
"""

__version__ = "0.1.0"
