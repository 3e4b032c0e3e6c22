"""What every job needs from its surroundings: a session, a file system and scratch space."""
