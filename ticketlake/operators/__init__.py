"""DataFrame-to-DataFrame operators: silver and gold tables and reports."""
