"""Analytic operators: pure functions from DataFrames to a DataFrame.

No operator runs an action, caches or changes session settings; each returns
a lazy plan for Catalyst to optimise as a whole.
"""
