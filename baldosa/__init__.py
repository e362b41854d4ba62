"""Tabular statistics on Spark.

DataFrame-in, DataFrame-out operators for cleaning, describing, encoding,
testing and modelling tabular data, and the jobs built from them for two
domains: property listings of one city and readers' like/dislike labels
for books.
"""

__version__ = "0.1.0"
