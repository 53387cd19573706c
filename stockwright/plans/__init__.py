"""Jobs: read a store directory, run operators, write outputs."""
