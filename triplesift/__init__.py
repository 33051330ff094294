"""Rank the entities and triples of an RDF graph on Spark, and filter the graph by score."""

__version__ = "0.1.0"
