"""Customer retention analytics on Spark.

Turns raw customer tables (users, behavioural events, purchases, campaign
exposures and churn outcomes) into daily facts, point-in-time customer
features, churn labels, churn scores with Shapley explanations, doubly robust
campaign uplift and dashboard report tables.  Every operator is a function from
DataFrames to DataFrames, so Catalyst plans the whole job and the work runs on
the executors.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
