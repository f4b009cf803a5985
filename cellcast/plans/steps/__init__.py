"""Standalone examples that apply each operator to a full table from a data directory.

They show the effect of a single pipeline step on real data and how to apply it to other tables.
"""
