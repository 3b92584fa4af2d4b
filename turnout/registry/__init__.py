"""Patient attribute history, derived from the registration system or from the mart alone."""
