"""Multi-step jobs that compute reports and write the results."""
