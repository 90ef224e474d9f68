"""faresight: taxi-trip reports on Apache Spark.

Three reports over monthly yellow-taxi trip files, each under two profiles:
the monthly mean tip ratio, hourly pickup activity with zone shares, and each
day's five busiest destinations.  Reports are composed from DataFrame
operators, written as sorted CSV files and published as key-value records.
"""

__version__ = "0.1.0"
