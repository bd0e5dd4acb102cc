"""The named jobs and queries of the catalogue, text, key/value and numeric work."""
