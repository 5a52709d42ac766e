"""Pass/fail validation of each layer, and audits that identify the offending rows."""
