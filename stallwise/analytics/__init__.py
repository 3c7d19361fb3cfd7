"""Reports built on the warehouse models: dashboard, peer comparisons, payments, customers and geography."""
