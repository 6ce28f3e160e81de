"""End-to-end jobs: each reads the market's tables from one folder and returns a DataFrame."""
