"""Clean raw string rows into typed sales records and report changed values and rejected rows."""
