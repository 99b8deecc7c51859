"""sources of tidewatch."""
