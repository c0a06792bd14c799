"""TF-IDF search over the policy library."""
