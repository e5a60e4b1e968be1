"""End-to-end jobs: each takes a session and the folder of raw tables and
returns its result as a DataFrame (reading back what it stored, where it
stores anything)."""
