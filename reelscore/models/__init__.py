"""Rating prediction models, with evaluation and recommendation utilities."""
