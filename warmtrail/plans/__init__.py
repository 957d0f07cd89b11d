"""End-to-end batch jobs that read input paths, publish an output directory and return a report."""
