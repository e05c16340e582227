"""DataFrame-to-DataFrame operators for the outreach programme."""
