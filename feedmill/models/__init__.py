"""Models trained on posts and orders."""
