"""Machine learning with MLlib: reproducible splits, linear regression and a recommender."""
