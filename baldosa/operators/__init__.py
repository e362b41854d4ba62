"""DataFrame operators: cleaning, combining, describing, ranking, sampling,
encoding, tests, clustering, decomposition, models and evaluation."""
