"""The warehouse models: staging views, a star schema and three marts."""
