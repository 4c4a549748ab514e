"""Readers and writers for input tables, CSV lines, stored tables and ranked output."""
