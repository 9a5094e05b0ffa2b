"""Column expressions shared by the jobs: formatting, dates, money and text."""
