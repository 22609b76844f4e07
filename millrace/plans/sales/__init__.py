"""Store, customer and item metrics, alerts and models derived from invoices."""
