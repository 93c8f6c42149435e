"""Help desk ticket and subscriber tables, ticket search and suggested resolutions."""
