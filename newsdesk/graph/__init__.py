"""Iterative algorithms on undirected graphs, given as a DataFrame of edges ``a, b[, weight]``.

Every step is a join or an aggregation with map-side combining, so no single task collects all
neighbours of a high-degree node. Every iteration is checkpointed to the shared work directory.
"""
