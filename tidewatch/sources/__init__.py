"""Reading and writing tables: typed scans, feed replies and versioned stores."""
