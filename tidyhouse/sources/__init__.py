"""Readers of the raw exports and writers of results, actions and messages."""
