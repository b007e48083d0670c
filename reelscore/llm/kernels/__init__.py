"""NumPy and Arrow kernels that process one batch of rows within a single task."""
