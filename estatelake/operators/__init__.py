"""DataFrame -> DataFrame operators of the platform."""
