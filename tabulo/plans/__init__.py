"""End-to-end jobs. Each takes the session and the folder holding the raw tables."""
