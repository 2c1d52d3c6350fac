"""Published jobs: each takes a session and the raw-table folder and returns a DataFrame."""
