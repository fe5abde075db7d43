"""Business reports on the replicated warehouse tables."""
