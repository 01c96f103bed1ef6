"""Parse landed CRM HTTP responses into typed rows."""
