"""Spark jobs for a mobile-game monetization warehouse.

Registration and purchase logs are cleaned, priced in US dollars with daily
exchange rates, loaded insert-only into a user table and a transaction table,
and reported on (headline KPIs, ARPU, ARPPU, cohort revenue and more).  Every
job is a function of DataFrames built from Spark's own operators, so Catalyst
plans it and the work spreads over the cluster.
"""

__all__ = ["schemas"]
