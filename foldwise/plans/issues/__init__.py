"""Jobs that predict view, vote and comment counts for reported civic issues."""
