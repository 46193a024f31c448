"""Ready-made reports composed from the operators."""
