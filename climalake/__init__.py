"""climalake: an hourly weather lake on Apache Spark.

The library lands forecast and geocoding responses, validates and unnests them
into a raw hourly table partitioned by date and hour, and rebuilds processed
tables from all history: latest reading per city and hour, derived bands,
wind alerts and wind chill, location metadata, and daily summaries.  Every
operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans, prunes and distributes the work.
"""

__version__ = "0.1.0"
