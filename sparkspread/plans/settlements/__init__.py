"""Revenue and production from daily electricity market trades."""
