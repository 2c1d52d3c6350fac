"""DataFrame operators: roll-ups, panel, quality checks, profiles, k-means and cluster metrics."""
