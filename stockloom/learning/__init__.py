"""Machine learning jobs that train on feed data and are evaluated on held-out data."""
