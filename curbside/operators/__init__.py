"""DataFrame operators that keep partitions balanced when keys are skewed."""
