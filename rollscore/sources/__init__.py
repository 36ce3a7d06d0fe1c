"""Data sources and sinks: warehouse tables, CSV deliveries and published tables."""
