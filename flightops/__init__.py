"""flightops: flight-operations analytics on Spark.

Cleans raw on-time, carrier, airport and weather feeds into a star schema,
computes punctuality, cancellation, route, weather and cause reports from one
set of shared aggregate expressions, and builds, trains, evaluates and
batch-scores a departure-delay classifier with MLlib.

Every public function takes and returns DataFrames (or writes tables at paths
it is given); nothing of fact-table size is brought to the Spark driver.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
