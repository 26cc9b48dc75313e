"""Scoring, prediction and clustering models trained on warehouse data.

Per-user and per-movie parameters stay in DataFrames and are never collected. Iterations are staged
on shared storage, so losing an executor means recomputing at most one step.
"""
