"""Readers and writers for input tables, directory trees, the message lake and warehouse tables."""
