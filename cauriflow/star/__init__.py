"""Build, update and report from the star schema."""
