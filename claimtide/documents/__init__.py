"""Nested documents and master profiles, and the jobs that keep them up to date."""
