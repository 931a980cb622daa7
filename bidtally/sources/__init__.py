"""Read the exchange's input tables and write warehouse tables."""
