"""Data quality: checks with tolerances, model tests, scores, quality gates and dashboards."""
