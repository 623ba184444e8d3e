"""operators of the star-schema library."""
