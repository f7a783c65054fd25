"""Column expressions shared by the operators: months, projections, distances, CSV fields."""
