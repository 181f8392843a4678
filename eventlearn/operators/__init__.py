"""DataFrame operators: events, features, classification and clustering."""
