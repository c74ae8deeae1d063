"""Whole jobs: over a folder of tables, or writing and reading stored outputs."""
