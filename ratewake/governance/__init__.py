"""Contracts, policies, lineage, evidence and service levels, computed as tables."""
