"""CDC sources: change feeds, their envelope format and the source databases."""
