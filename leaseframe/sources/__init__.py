"""Read the leasing application's tables and the accounting feeds, and stage them for reporting."""
