"""Column expressions shared by the jobs: text cleanup, HTML patterns, dockets."""
