"""Multi-report plans: the one-scan batch and the incremental summary merge."""
