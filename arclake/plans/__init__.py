"""The jobs: landing, silver, gold, quality, history and network."""
