"""streaming of the aeolus package."""
