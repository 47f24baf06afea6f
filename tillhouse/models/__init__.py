"""Models trained on the fact table.

Each model is fitted to sums or counts that Spark aggregates in a single pass over all rows, so
the cost of fitting does not grow with the number of sales.
"""
