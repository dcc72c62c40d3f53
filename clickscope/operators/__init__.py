"""DataFrame operators: profiling, preparation, sampling, encoding, training, evaluation, explanation."""
