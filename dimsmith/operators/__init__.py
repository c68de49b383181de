"""DataFrame-to-DataFrame operators for maintaining dimensions from change feeds."""
