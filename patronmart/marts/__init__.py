"""The two customer marts, their metric groups and their daily refresh."""
