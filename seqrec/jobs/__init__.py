"""End-to-end jobs. Each takes an input and an output directory, writes its files and produces a report."""
