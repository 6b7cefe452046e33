"""Table storage jobs: CSV export, chunking, transfer and physical layout."""
