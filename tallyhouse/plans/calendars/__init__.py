"""Calendar and time-of-day dimensions."""
