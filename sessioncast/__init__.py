"""sessioncast: early-session purchase prediction on Spark.

Turns clickstream events into early-session features, splits sessions by
time, fits class-balanced classifiers, picks a decision threshold on
validation data and reports ranking, calibration, lift, threshold and
effect tables - all as Spark DataFrames.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "ml"]
