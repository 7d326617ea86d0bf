"""Reusable column expressions: NaN handling, recodes, ratios, losses and scoring rules."""
