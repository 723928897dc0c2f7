"""Column expressions: angles, curves, times, distances, labels and strict JSON."""
