"""operators of the aeolus package."""
