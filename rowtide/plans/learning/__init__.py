"""Machine learning jobs trained on the warehouse and the change feed."""
