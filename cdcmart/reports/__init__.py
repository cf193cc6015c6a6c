"""Business reports over the warehouse tables."""
