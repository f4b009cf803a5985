"""Map countries and their GDP and population density to grid cells."""
