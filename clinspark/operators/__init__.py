"""DataFrame operators of the two clinical workflows."""
