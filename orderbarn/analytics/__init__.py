"""Iterative and statistical analyses of the stored orders."""
