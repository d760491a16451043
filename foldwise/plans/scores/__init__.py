"""Jobs that evaluate and ensemble predictions from external models."""
