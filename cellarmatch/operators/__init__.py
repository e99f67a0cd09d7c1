"""DataFrame operators of the allocation: counts, award, cap, improvement."""
