"""What every other package builds on: the session, folders and shared scratch space."""
