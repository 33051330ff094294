"""Column expressions for RDF terms, N-Triples lines and arithmetic. None of them runs a job."""
