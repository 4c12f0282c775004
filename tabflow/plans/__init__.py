"""Batch jobs. Each takes input and output locations and chains sources and operators."""
