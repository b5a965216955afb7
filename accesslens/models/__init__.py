"""Models fitted on stored data. Spark aggregates the data; only model parameters are collected."""
