"""Readers and writers: warehouse tables, extract zones, stored layouts."""
