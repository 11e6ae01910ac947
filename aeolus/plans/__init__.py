"""plans of the aeolus package."""
