"""Schema analysis: catalog reports, and the dependency graph of tables and reports."""
