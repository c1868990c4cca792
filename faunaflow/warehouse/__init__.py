"""The seven warehouse tables, the loads that populate them and the marts that read them."""
