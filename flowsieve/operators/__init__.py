"""DataFrame operators: profiling, cleaning, features, folds, models, metrics and reports."""
