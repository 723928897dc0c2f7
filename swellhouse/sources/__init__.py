"""Readers for raw tables, landed provider responses, contest pages and manually maintained CSV seeds."""
