"""Composed jobs: the match frames every query starts from, profiles and pipelines."""
