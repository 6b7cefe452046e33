"""Portfolio spend analysis: transaction extracts and breakdowns by category and merchant."""
