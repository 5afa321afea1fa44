"""DataFrame-to-DataFrame steps of the model."""
