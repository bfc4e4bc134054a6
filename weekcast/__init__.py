"""weekcast: demand analytics and forecasting on Spark DataFrames.

The library profiles weekly delivery history, turns high-cardinality keys
(depot, channel, route, client, product) into exact quantile statistics of
demand with fallbacks for unseen keys, trains MLlib tree models on those
features and writes batch forecasts. Every job is a DataFrame plan; the core
work runs on Spark executors.
"""

__version__ = "0.1.0"
