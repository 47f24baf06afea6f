"""Text corpus preparation for LLM training: filtering, deduplication, mixing and packing.

Operators take DataFrames and read only the columns listed in their docstrings, so extra columns
never cause name collisions. Null text is treated as empty, and empty input gives an empty result.
Nothing else in the library depends on this package.
"""
