"""Load CSV exports into raw tables and audit their contents."""
