"""Analytical queries on the fare history, as functions from stored tables to a DataFrame.

Windows are partitioned by journey (at most one offer per run) or by search, or run over pre-aggregated
rows. Offers are never windowed by route, because a single route may hold a large share of them.
"""
