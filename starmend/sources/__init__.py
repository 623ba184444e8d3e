"""sources of the star-schema library."""
