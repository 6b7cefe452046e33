"""Fast estimates with known error, based on mergeable sketches or sampling."""
