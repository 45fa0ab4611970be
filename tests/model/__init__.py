"""Brute-force Python reference implementation of the jobs, using loops, pairwise comparison and exact fractions."""
