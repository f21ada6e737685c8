"""Column expressions shared by the jobs: text cleanup, parsing and encoding."""
