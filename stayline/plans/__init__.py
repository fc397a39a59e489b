"""End-to-end batch jobs that read events and keep stored tables up to date."""
