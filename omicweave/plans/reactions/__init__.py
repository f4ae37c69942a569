"""Queries over the reaction graph: pathways, enzymes and the conversion network."""
