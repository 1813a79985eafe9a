"""weekcast: weekly demand forecasting on Apache Spark.

Turns raw shop orders into weekly statistics per product category and
place, builds lag and trend features, splits them by time, trains and
scores boosted-tree forecasters against simple baselines, and monitors
drift and forecast quality. Every step is a DataFrame-in / DataFrame-out
function so that Catalyst plans the whole chain.
"""

from weekcast.session import work_dir

__all__ = ["work_dir"]
