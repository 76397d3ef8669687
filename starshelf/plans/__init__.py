"""Multi-step batch jobs that read from one directory and write to another."""
