"""Readers for the inputs and writers for results."""
