"""Native column expressions: ids, kickoff slots, identity keys, book names and typed parsing."""
