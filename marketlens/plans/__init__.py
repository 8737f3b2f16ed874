"""End-to-end jobs. Each takes a session and a tables folder and returns its result."""
