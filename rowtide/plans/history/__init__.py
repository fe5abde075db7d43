"""Jobs that reconstruct historical state from the changelog."""
