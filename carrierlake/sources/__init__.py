"""Readers for the replicated tables, the change log and the event stream."""
