"""DataFrame-to-DataFrame building blocks of the listening model."""
