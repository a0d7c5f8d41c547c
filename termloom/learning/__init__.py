"""Models fitted to the matrix: classifiers, clusters, factorisations, topics and embeddings."""
