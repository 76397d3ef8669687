"""Models trained on reviews: prediction, recommendation, clustering and topic modelling."""
