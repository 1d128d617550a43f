"""Storage layer: Hadoop file system utilities, table writers and the shared workspace."""
