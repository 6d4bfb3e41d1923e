"""Analyze developer activity by location and weather with Spark.

``raincheck.queries`` provides the built-in jobs and reports. Each takes a Spark session and an input directory.
The underlying packages work with any DataFrames that conform to ``raincheck.schemas``.
"""

__version__ = "0.1.0"
