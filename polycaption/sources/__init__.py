"""Storage readers and writers. Paths are Hadoop URIs with any scheme the cluster supports."""
