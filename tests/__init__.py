"""Tests for the ratewake library."""
