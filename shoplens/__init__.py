"""shoplens: growth analytics for marketplace order data on Spark.

Loads and cleans raw order extracts, answers funnel, cohort, payment and
KPI questions, builds leakage-safe first-order features, segments
customers, runs hypothesis tests and trains, evaluates and applies a
repeat-purchase propensity model.  Every row-level step is a Spark
DataFrame plan; only small aggregated results reach the driver.
"""

__version__ = "0.1.0"
