"""Reports on the warehouse tables in a dataset directory."""
