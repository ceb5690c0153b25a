"""Billing jobs: percentage rent, late fees, expense recoveries, arrears, and annual operating statements."""
