"""DataFrame operators, grouped by domain.  All are lazy transformations."""
