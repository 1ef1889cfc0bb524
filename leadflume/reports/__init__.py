"""Dashboard reports. Each report takes a fact or sales-rep table and a `Selection`, and returns a DataFrame."""
