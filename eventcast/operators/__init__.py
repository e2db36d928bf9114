"""DataFrame-to-DataFrame operators. They take ``now`` and parameters as arguments,
collect nothing to the driver and do no I/O of their own."""
