"""User-level reports and jobs, each a DataFrame plan over the sources."""
