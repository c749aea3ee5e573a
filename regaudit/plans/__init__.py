"""Runnable jobs: each function takes a session and the folder holding the
landed tables, reads them with declared schemas and returns a DataFrame."""
