"""Reading logs and tables with declared schemas, and the log conventions."""
