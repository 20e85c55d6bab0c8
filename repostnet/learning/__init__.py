"""Graph-based models: spam classification, segmentation, recommendations and embeddings."""
