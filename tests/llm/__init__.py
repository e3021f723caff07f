"""Tests for the corpus operators. All texts, keys, URLs and chat turns are synthetic."""
