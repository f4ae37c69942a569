"""Protein groups: graph edges, identification confidence, abundance statistics and models."""
