"""Input readers and table storage that lets interrupted runs resume."""
