"""DataFrame -> DataFrame operators.  Each works the same on a batch or on one
micro-batch of a stream, and none collects rows to the driver."""
