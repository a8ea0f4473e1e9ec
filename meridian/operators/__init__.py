"""DataFrame operators: graph building blocks, PageRank, ranking, vectors and clustering."""
