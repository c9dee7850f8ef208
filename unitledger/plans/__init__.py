"""Plans: the after-sales jobs, one module per business area."""
