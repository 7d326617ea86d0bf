"""Resumable preparation and training runs, and ready-to-run jobs over a data folder."""
