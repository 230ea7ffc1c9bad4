"""Read, validate, write and catalog files on any storage system that Spark supports."""
