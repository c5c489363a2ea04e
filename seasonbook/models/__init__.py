"""Models trained on the activity log and the ledger, all fitted with Spark."""
