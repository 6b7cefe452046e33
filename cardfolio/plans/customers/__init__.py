"""Customer analytics: RFM scores, segments, historical snapshots, regions, demographics and households."""
