"""Iterative algorithms on the similarity graph and the bipartite user-movie rating graph."""
