"""Jobs on a wide table of loan features with many missing values."""
