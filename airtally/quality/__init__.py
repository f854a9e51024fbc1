"""Data quality checks that preview loads, explain dropped rows and find inconsistent inputs."""
