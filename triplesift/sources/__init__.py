"""Readers and writers for N-Triples, matrix text files, run folders and versioned tables."""
