"""sinks of tidewatch."""
