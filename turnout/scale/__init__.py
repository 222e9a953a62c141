"""Building blocks that give exact results and balanced partitions on heavily skewed data."""
