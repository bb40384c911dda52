"""Query plans: staging, dimensions, fact, marts, checks and profiles composed from operators."""
