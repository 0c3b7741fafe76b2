"""DataFrame-to-DataFrame building blocks of the measurement."""
