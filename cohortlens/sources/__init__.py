"""Readers for the patient tables and writers for results."""
