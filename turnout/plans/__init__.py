"""End-to-end pipelines that compose operators to turn inputs into published tables."""
