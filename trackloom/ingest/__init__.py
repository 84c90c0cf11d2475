"""Parse the manifest and the service's landed JSON into flat entries."""
