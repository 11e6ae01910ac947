"""functions of the aeolus package."""
