"""Reports on leads, cars, revenue and clients, computed from stored history."""
