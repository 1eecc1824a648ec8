"""Sources: lake tables, recorded API responses and object listings."""
