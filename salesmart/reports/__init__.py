"""Reports built from silver that supplement the eight gold tables."""
