"""DataFrame operators: quality, indicators, features, statistics, selection,
training, evaluation, trades and risk."""
