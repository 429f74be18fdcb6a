"""Readers and writers: warehouse tables, text exports, file feeds, HTTP and stored results."""
