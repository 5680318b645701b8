"""DataFrame-to-DataFrame building blocks. None of them starts a Spark action."""
