"""Output sinks. Every sink applies writes atomically."""
