"""Queries over the metabolite graph: names, chemistry, classes, pathways and study designs."""
