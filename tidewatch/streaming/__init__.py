"""streaming of tidewatch."""
