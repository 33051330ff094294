"""Spark plan utilities shared by the operators: lineage truncation, salting, global ordering."""
