"""I/O for input tables, event and catalog files, warehouse tables and scratch space."""
