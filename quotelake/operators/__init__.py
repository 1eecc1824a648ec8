"""DataFrame -> DataFrame operators of the lake."""
