"""Order-sensitive operators Spark has no single method for, built from joins,
grouping and windows so that a hot key is split over many tasks."""
