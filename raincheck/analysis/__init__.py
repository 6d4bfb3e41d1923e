"""Reports and statistics on events, places and stored weather."""
