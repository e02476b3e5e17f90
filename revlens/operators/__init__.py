"""DataFrame operators: profiling, sampling, request handling, features, models, drift."""
