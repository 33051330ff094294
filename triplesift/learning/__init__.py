"""Graph and matrix models: scoring, classification, link prediction, communities and embeddings."""
