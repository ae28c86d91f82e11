"""Readers and writers: warehouse tables, CSV deliveries, JDBC and the warehouse layout."""
