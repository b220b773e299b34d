"""Input schemas, readers, writers and the folders jobs write to."""
