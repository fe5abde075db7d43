"""Jobs that decode raw CDC lines into typed change rows tagged with their source."""
