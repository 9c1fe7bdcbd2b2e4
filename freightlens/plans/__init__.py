"""End-to-end jobs: read input locations, run the operators, write outputs."""
