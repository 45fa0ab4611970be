"""Transform the two raw sources into the prepared tables: tracks, awards and their bridge table."""
