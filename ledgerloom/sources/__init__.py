"""Scans, sources and sinks: table readers, export pickers, CSV loaders."""
