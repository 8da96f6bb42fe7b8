"""Jobs that train models on listing and traffic data."""
