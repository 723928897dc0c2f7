"""Models fitted to the warehouse data: corrections, risks, ratings, clusters and thresholds."""
