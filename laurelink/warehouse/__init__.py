"""Build, validate, load and audit the star schema."""
