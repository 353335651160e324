"""Column functions shared by batch and streaming jobs."""
