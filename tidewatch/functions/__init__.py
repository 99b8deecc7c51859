"""functions of tidewatch."""
