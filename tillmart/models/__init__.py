"""Models trained on the feeds. Those that take a cutoff train only on data before that date."""
