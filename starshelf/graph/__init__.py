"""Analyses of the bipartite reviewer-product graph."""
