"""DataFrame operators of the credit-risk workload."""
