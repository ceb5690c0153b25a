"""DataFrame operations shared by multiple reports."""
