"""Jobs on a partially labelled dataset of dense numeric vectors."""
