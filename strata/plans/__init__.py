"""Composed jobs: the medallion flow, analytics, data-quality reports, the model."""
