"""Multi-step jobs that write their results to a directory and can be resumed after an interruption."""
