"""Column-level building blocks: payload packing, hashing, paths and typing."""
