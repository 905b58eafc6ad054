"""DataFrame -> DataFrame building blocks used by the batch and streaming jobs."""
