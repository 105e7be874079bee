"""Readers for input tables and text files, and storage for results and models."""
