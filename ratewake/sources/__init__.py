"""Readers and writers for input tables, landing zone files, versioned tables and exports."""
