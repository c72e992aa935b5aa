"""DataFrame -> DataFrame operators of the ridership pipeline."""
