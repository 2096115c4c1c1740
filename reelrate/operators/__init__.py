"""DataFrame operators that give exact results and keep partitions balanced under heavy key skew."""
