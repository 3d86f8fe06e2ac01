"""Card-payment back-office audits on Spark DataFrames.

The package checks charged fees against contracted tariffs, consolidates
scheme-cost feeds onto billing calendars, reconciles consolidated tables with
their sources, and runs data-quality checks on margin targets, merchant
segmentation and BI export period columns. Every job is a function from
DataFrames to DataFrames; reading and writing happen only at the edges.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
