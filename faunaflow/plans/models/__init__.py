"""Models trained on the warehouse tables in a dataset directory."""
