"""sources of the aeolus package."""
