"""Plans that compose operators into donation tables, reports, exports and runs."""
