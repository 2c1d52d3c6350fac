"""Regional flood-vulnerability analytics on Spark.

Raw landed inputs (paged flood API responses, per-point weather documents, waste
and disaster-impact extracts and a region dimension) become annual tables, a
region-by-year panel with derived features, quality reports, profiles and
k-means vulnerability tiers.  Every operator is a lazy ``DataFrame`` transform.
"""

__version__ = "0.4.0"
