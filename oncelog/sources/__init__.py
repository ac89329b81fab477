"""Sources: feed folders and their files, streaming readers and job settings."""
