"""plans of the star-schema library."""
