"""Bills and cost analyses over readings that are priced exactly once."""
