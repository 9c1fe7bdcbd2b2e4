"""Readers and writers for charge lines, reference tables and outputs."""
