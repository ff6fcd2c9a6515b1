"""Read-only reports for dashboards and warehouse operators."""
