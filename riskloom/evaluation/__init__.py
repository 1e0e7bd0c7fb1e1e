"""Exact evaluation of deployed models against ground-truth labels."""
