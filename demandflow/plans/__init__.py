"""End-to-end jobs: each reads the raw tables of a data folder and returns a DataFrame."""
