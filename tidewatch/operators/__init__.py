"""operators of tidewatch."""
