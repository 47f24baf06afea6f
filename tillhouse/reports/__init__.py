"""Reports on the fact table. Each is a function that takes the table and returns a DataFrame.

Unless documented otherwise, a report covers sales with a positive price, includes duplicate rows
and returns, keeps null keys as separate groups, and ignores null amounts.
"""
