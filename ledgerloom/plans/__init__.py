"""The sales warehouse: bronze, silver and gold tables, their checks, reports
and layer jobs, composed from the generic operators."""
