"""DataFrame operators: profiling, normalisation, validation and analytics."""
