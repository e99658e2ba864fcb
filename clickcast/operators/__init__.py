"""DataFrame operators: parsing, sampling, scaling, encoding, profiling and evaluation."""
