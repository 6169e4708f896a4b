"""Input schemas, intermediate data storage and atomic output writes."""
