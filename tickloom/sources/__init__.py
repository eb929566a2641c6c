"""Readers for landed polls, the topic, the archive and query input tables."""
