"""Readers, writers and the persisted tables that jobs maintain."""
