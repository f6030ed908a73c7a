"""DataFrame operators: typing, features, analytics, quality, graphs and models."""
