"""Read inputs against declared schemas and publish tables atomically."""
