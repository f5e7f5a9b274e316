"""Data quality checks that reconcile the facts, the mart and the audit logs."""
