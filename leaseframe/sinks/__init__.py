"""Sinks that write results atomically, so readers never see partial output."""
