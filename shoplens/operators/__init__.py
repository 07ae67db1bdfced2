"""Distributed building blocks Spark lacks as one call: global ordered
positions and running totals, exact interpolated quantiles, ranking metrics,
bootstrap resampling and contingency statistics."""
