"""DataFrame operators: ``DataFrame -> DataFrame`` transforms that trigger no action."""
