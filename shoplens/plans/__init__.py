"""Query plans: dashboard, features, statistics, segmentation and propensity jobs."""
