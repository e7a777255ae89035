"""Read-only reports on the source and the lake layers. Each report returns a DataFrame."""
