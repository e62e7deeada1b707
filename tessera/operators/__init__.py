"""DataFrame -> DataFrame operators of the research engine."""
