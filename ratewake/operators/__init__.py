"""Generic DataFrame operators with no market or governance logic."""
