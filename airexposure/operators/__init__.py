"""DataFrame -> DataFrame building blocks; none collects to the driver."""
