"""Conflict events: loading, cleaning, revising, exporting and reporting."""
